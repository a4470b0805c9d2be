WITH
ranges AS (
    SELECT pid, cd, esd::DATE AS first_day, coalesce(eed::DATE, DATE '20000-01-01') AS final_day
    FROM pgm
    WHERE del = 0 AND cd IS NOT NULL AND final_day >= first_day
),
-- A spell starts wherever no range covers the day before.
starts AS (
    SELECT DISTINCT pid, cd, first_day AS start_day
    FROM ranges r
    WHERE NOT EXISTS (
        FROM ranges o
        WHERE o.pid = r.pid AND o.cd = r.cd AND r.first_day - 1 BETWEEN o.first_day AND o.final_day)
)
SELECT
    r.pid, r.cd, start_day, nullif(max(final_day), DATE '20000-01-01') AS end_day,
    count(*) AS records
FROM ranges r ASOF JOIN starts s ON r.pid = s.pid AND r.cd = s.cd AND first_day >= start_day
GROUP BY r.pid, r.cd, start_day
