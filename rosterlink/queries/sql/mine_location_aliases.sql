WITH
visits AS (
    SELECT course_location, id, sc
    FROM {{prepare_enrollments}} JOIN {{match_enrollments}} USING (source_file, row_no)
    WHERE course_location NOT IN (SELECT nm FROM {{school_names}} WHERE nm IS NOT NULL)
        AND course_location IS NOT NULL
),
totals AS (
    SELECT course_location, count(*) AS records, count(DISTINCT id) AS students
    FROM visits
    GROUP BY course_location
),
favorites AS (
    SELECT course_location, sc, count(DISTINCT id) AS voters
    FROM visits
    WHERE id IS NOT NULL
    GROUP BY course_location, sc
    QUALIFY row_number() OVER (PARTITION BY course_location ORDER BY voters DESC, sc) = 1
)
SELECT
    course_location, records, students, sc, coalesce(voters, 0) AS votes,
    votes >= 3 AND votes > students / 2 AS accepted
FROM totals LEFT JOIN favorites USING (course_location)
