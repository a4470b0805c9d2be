SELECT *
FROM pgm
WHERE pid = (SELECT pid FROM pgm GROUP BY pid ORDER BY count(*) DESC, pid LIMIT 1)
