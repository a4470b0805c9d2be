WITH
reviews AS (FROM link_reviews JOIN {{score_name_pairs}} USING (review_id)),
rated AS (
    SELECT
        threshold::INT AS threshold,
        count(*) FILTER (score > threshold AND is_match) AS true_positives,
        count(*) FILTER (score > threshold AND NOT is_match) AS false_positives,
        count(*) FILTER (score <= threshold AND is_match) AS false_negatives,
        2 * true_positives
            / greatest(1, 2 * true_positives + false_positives + false_negatives) AS f1
    FROM range(100) t (threshold) LEFT JOIN reviews ON true
    GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM rated
