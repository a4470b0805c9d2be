-- The student row that represents each student on the roster.
SELECT *
FROM stu
WHERE del = 0 AND gr NOT IN (14, 17, 18) AND sp NOT IN ('K', 'N')
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ld IS NOT NULL, ed NULLS LAST, tg NULLS FIRST, sc, sn) = 1
