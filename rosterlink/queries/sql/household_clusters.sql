WITH
students AS {{chosen_student_rows}},
details (id, kind, value) AS (
    SELECT id, 'mail', lower(regexp_replace(pem, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    FROM students
    UNION ALL
    SELECT id, 'phone', regexp_replace(tl, '\D', '', 'g') FROM students
),
real_details AS (
    FROM details WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
),
nodes (node) AS (SELECT id FROM students),
edges (a, b) AS (SELECT l.id, r.id FROM real_details l JOIN real_details r USING (kind, value))
SELECT node AS id, lowest AS household_id, size AS household_size FROM {{components}}
