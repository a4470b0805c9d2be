WITH
nodes (node) AS (SELECT id FROM {{chosen_student_rows}}),
edges (a, b) AS (SELECT id_a, id_b FROM {{duplicate_students}})
SELECT node AS id, lowest AS cluster_id, size AS cluster_size FROM {{components}}
