-- The caller's table `name_pairs` with the `raw_score` and `score` of `left_name` and `right_name`.
WITH
names AS (SELECT left_name AS name FROM name_pairs UNION SELECT right_name FROM name_pairs),
worded AS {{name_words}},
parts AS (
    SELECT
        left_name, right_name,
        length(array_to_string(list_intersect(l.words, r.words), ' ')) AS s,
        array_to_string(list_filter(l.words, lambda w: NOT list_contains(r.words, w)), ' ') AS a,
        array_to_string(list_filter(r.words, lambda w: NOT list_contains(l.words, w)), ' ') AS b
    FROM (SELECT DISTINCT left_name, right_name FROM name_pairs)
    JOIN worded l ON l.name = left_name AND len(l.words) > 0
    JOIN worded r ON r.name = right_name AND len(r.words) > 0
),
-- levenshtein counts bytes, so characters beyond ASCII get stand-ins that no key contains.
narrowed AS (
    SELECT
        left_name, right_name, coalesce(s, 0) AS s,
        coalesce(array_to_string(list_intersect(
            regexp_extract_all(a, '[^ -~]'), regexp_extract_all(b, '[^ -~]')), ''), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ$%&()*+,-./:;<=>@[]^_|~' AS spare,
        regexp_replace(translate(coalesce(a, ''), wide, spare), '[^ -~]', '?', 'g') AS x,
        regexp_replace(translate(coalesce(b, ''), wide, spare), '[^ -~]', '!', 'g') AS y
    FROM parts
),
-- With enough filler around its characters, y is as far from x as it has characters not in common.
measured AS (
    SELECT
        *,
        CASE WHEN s > 0 THEN s + 1 ELSE 0 END AS p,
        repeat('#', length(x)) AS filler,
        filler || regexp_replace(y, '.', '\0' || filler, 'g') AS padded,
        length(padded) - levenshtein(x, padded) AS common
    FROM narrowed
),
scored AS MATERIALIZED (
    SELECT left_name, right_name, CASE WHEN x = '' OR y = '' THEN 100 ELSE greatest(
        200 * s / (s + p + length(x)),
        200 * s / (s + p + length(y)),
        200 * (p + common) / (2 * p + length(x) + length(y))) END AS raw
    FROM measured
)
SELECT name_pairs.*, coalesce(raw, 0) AS raw_score, round_even(coalesce(raw, 0), 0)::INT AS score
FROM name_pairs LEFT JOIN scored USING (left_name, right_name)
