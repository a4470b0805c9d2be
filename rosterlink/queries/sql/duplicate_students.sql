WITH
roster AS {{build_roster}},
name_pairs AS (
    SELECT
        a.id AS id_a, b.id AS id_b, a.sc = b.sc AS same_school,
        a.fullname AS left_name, b.fullname AS right_name
    FROM roster a JOIN roster b ON a.bd = b.bd AND a.id < b.id
)
SELECT id_a, id_b, score, same_school FROM {{name_scores}} WHERE score > 85
