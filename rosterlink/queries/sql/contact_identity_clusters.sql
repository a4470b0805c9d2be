WITH
links AS (SELECT DISTINCT * FROM {{contact_links}}),
nodes (node) AS (SELECT DISTINCT contact_id FROM links),
edges (a, b) AS (SELECT l.contact_id, r.contact_id FROM links l JOIN links r USING (id)),
clusters AS {{components}},
reached AS (
    SELECT lowest, count(DISTINCT id) AS students
    FROM clusters JOIN links ON node = contact_id
    GROUP BY lowest
)
SELECT node AS contact_id, lowest AS cluster_contact, size AS contacts, students
FROM clusters JOIN reached USING (lowest)
