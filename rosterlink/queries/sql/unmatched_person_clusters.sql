WITH
unmatched AS (
    SELECT
        source_file, row_no, contact_id, p.birthdate, p.csv_fullname,
        row_number() OVER (ORDER BY source_file, row_no) AS node
    FROM {{match_enrollments}}
    JOIN enrollment_rows USING (source_file, row_no)
    JOIN {{prepare_enrollments}} p USING (source_file, row_no)
    WHERE id IS NULL
),
name_pairs AS (
    SELECT l.node AS one, r.node AS other, l.csv_fullname AS left_name, r.csv_fullname AS right_name
    FROM unmatched l JOIN unmatched r USING (birthdate)
),
nodes AS (SELECT node FROM unmatched),
edges (a, b) AS (
    SELECT l.node, r.node FROM unmatched l JOIN unmatched r USING (contact_id)
    UNION
    SELECT one, other FROM {{name_scores}} WHERE score > 85
)
SELECT
    u.source_file, u.row_no, head.source_file AS lead_file, head.row_no AS lead_row_no,
    size AS cluster_rows
FROM {{components}} c
JOIN unmatched u ON u.node = c.node
JOIN unmatched head ON head.node = c.lowest
