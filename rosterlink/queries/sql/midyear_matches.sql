-- The match result against the roster as it stood before 2026.
WITH earlier AS (SELECT * FROM stu WHERE ed IS NULL OR ed < DATE '2026-01-01')
FROM (WITH stu AS (FROM earlier) FROM {{match_enrollments}})
