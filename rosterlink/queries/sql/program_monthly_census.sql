WITH months AS (
    SELECT unnest(generate_series(DATE '2021-08-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE
        AS month_start
)
SELECT
    cd, month_start, count(DISTINCT pid) AS students,
    count(*) FILTER (start_day >= month_start) AS entries,
    count(*) FILTER (end_day <= last_day(month_start)) AS exits
FROM {{program_spells}}
JOIN months ON start_day <= last_day(month_start) AND (end_day IS NULL OR end_day >= month_start)
GROUP BY cd, month_start
