WITH
s AS (SELECT * FROM {{chosen_student_rows}} LEFT JOIN sup USING (sc, sn)),
codes AS (SELECT * FROM cod WHERE tc = 'STU'),
attempts (sc, lookup, no_key, found) AS (
    SELECT sc, 'school', false, EXISTS (FROM loc WHERE cd = s.sc) FROM s
    UNION ALL
    SELECT sc, 'counselor', cu IS NULL, EXISTS (FROM tch WHERE sc = s.sc AND tn = s.cu) FROM s
    UNION ALL
    SELECT sc, 'supplement', false, EXISTS (FROM sup WHERE sc = s.sc AND sn = s.sn) FROM s
    UNION ALL
    SELECT sc, 'fluency', lf IS NULL, EXISTS (FROM codes WHERE fc = 'LF' AND cd = s.lf) FROM s
    UNION ALL
    SELECT sc, 'home_lang', hl IS NULL, EXISTS (FROM codes WHERE fc = 'HL' AND cd = s.hl) FROM s
    UNION ALL
    SELECT sc, 'con_lang', cl IS NULL, EXISTS (FROM codes WHERE fc = 'HL' AND cd = s.cl) FROM s
    UNION ALL
    SELECT sc, 'race', ard IS NULL, EXISTS (FROM codes WHERE fc = 'EC' AND cd = s.ard) FROM s
)
SELECT
    sc, lookup,
    count(*) FILTER (no_key) AS no_key,
    count(*) FILTER (NOT no_key AND NOT found) AS not_found,
    count(*) FILTER (found) AS resolved
FROM attempts
GROUP BY sc, lookup
