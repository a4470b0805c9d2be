WITH
verdicts AS (
    FROM link_reviews
    WHERE is_match IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_file, row_no, student_id
        ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
),
judged AS (
    SELECT match_type, is_match, coalesce(id = student_id, false) AS linked
    FROM verdicts JOIN {{match_enrollments}} USING (source_file, row_no)
),
tiers AS (
    SELECT unnest(['Fuzzy Name + Birthdate', 'School ID', 'Fuzzy Name + Location', 'No Match'])
        AS match_type
)
SELECT
    match_type,
    count(*) FILTER (linked AND is_match) AS confirmed,
    count(*) FILTER (linked AND NOT is_match) AS refuted,
    count(*) FILTER (NOT linked AND is_match) AS missed,
    count(*) FILTER (NOT linked AND NOT is_match) AS rightly_avoided,
    confirmed / nullif(confirmed + refuted, 0) AS link_precision
FROM tiers LEFT JOIN judged USING (match_type)
GROUP BY match_type
