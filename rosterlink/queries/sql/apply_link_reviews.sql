WITH verdicts AS (
    FROM link_reviews
    WHERE is_match IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_file, row_no, student_id
        ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
), approvals AS (
    FROM verdicts
    WHERE is_match AND student_id IN (SELECT id FROM {{build_roster}})
    QUALIFY row_number() OVER (
        PARTITION BY source_file, row_no ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
)
SELECT
    m.source_file, m.row_no, m.id AS matched_id,
    coalesce(a.student_id, if(v.review_id IS NULL, m.id, NULL)) AS id,
    CASE WHEN a.student_id = m.id THEN 'confirmed'
         WHEN a.student_id != m.id THEN 'replaced'
         WHEN a.student_id IS NOT NULL THEN 'added'
         WHEN v.review_id IS NOT NULL THEN 'removed' ELSE 'unchanged' END AS action,
    coalesce(a.review_id, v.review_id) AS review_id
FROM {{match_enrollments}} m
LEFT JOIN approvals a ON a.source_file = m.source_file AND a.row_no = m.row_no
LEFT JOIN verdicts v
    ON v.source_file = m.source_file AND v.row_no = m.row_no AND v.student_id = m.id
    AND NOT v.is_match
