SELECT
    CASE grouping(sc, gr) WHEN 0 THEN 'grade' WHEN 1 THEN 'school' ELSE 'all' END AS scope,
    sc, gr, count(*) AS students, count(by_number_only) AS participants,
    count(by_number_only) / nullif(count(*), 0) AS share
FROM {{chosen_student_rows}} LEFT JOIN {{participants}} USING (id)
GROUP BY ROLLUP (sc, gr)
