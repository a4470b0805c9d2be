WITH
links AS {{contact_links}},
totals AS (
    SELECT contact_id, count(DISTINCT id) AS students, count(id) AS linked_rows, count(*) total_rows
    FROM links
    GROUP BY contact_id
),
majorities AS (
    SELECT contact_id, id, count(*) AS votes
    FROM links
    WHERE id IS NOT NULL
    GROUP BY contact_id, id
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY votes DESC, id) = 1
)
SELECT contact_id, id, coalesce(votes, 0) AS votes, students, linked_rows, total_rows
FROM totals LEFT JOIN majorities USING (contact_id)
