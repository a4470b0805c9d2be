WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
blocks (tier, block_key, records, distinct_names, students) AS (
    SELECT
        'birthdate', birthdate::VARCHAR, count(*), count(DISTINCT csv_fullname),
        (SELECT count(*) FROM roster WHERE bd = birthdate)
    FROM prepared
    GROUP BY birthdate
    UNION ALL
    SELECT
        'location', course_location, count(*), count(DISTINCT csv_fullname),
        (SELECT count(*) FROM roster WHERE nm = course_location)
    FROM prepared
    GROUP BY course_location
)
SELECT *, records * students AS pairs FROM blocks WHERE block_key IS NOT NULL
