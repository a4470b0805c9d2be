WITH name_pairs AS (
    SELECT review_id, form_name AS left_name, record_name AS right_name FROM link_reviews
)
SELECT review_id, raw_score, score, score > 85 AS passes FROM {{name_scores}}
