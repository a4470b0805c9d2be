-- The profiles when texts compare in lower case and without trailing spaces.
WITH chosen AS (
    SELECT *
    FROM stu
    WHERE del = 0 AND gr NOT IN (14, 17, 18) AND lower(rtrim(sp, ' ')) NOT IN ('k', 'n')
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY ld IS NOT NULL, ed NULLS LAST, lower(rtrim(tg, ' ')) NULLS FIRST, sc, sn) = 1
), codes AS (
    SELECT lower(rtrim(fc, ' ')) AS field, lower(rtrim(cd, ' ')) AS code, de
    FROM cod
    WHERE lower(rtrim(tc, ' ')) = 'stu'
    QUALIFY row_number() OVER (PARTITION BY field, code ORDER BY tc, fc, cd) = 1
)
SELECT
    s.id, s.ln, s.fn, s.bd::DATE AS bd, s.sc, school.nm, s.gr, s.ad, s.cy, s.st, s.zc, s.tl, s.cl,
    s.pg, s.pem, s.sem, s.sn, s.mn, s.gn, s.fna, s.lna,
    CASE WHEN s.gr >= 6 THEN tch.te ELSE '' END AS counselor,
    s.u11,
    (SELECT de FROM codes WHERE field = 'lf' AND code = lower(rtrim(s.lf, ' '))) AS ell,
    s.gg, s.ggn, s.tg, s.ld, s.lf, s.sp, s.cid,
    (SELECT de FROM codes WHERE field = 'ec' AND code = lower(rtrim(ard, ' '))) AS resolved_race,
    (SELECT de FROM codes WHERE field = 'hl' AND code = lower(rtrim(s.hl, ' '))) AS home_lang,
    (SELECT de FROM codes WHERE field = 'hl' AND code = lower(rtrim(s.cl, ' '))) AS con_lang
FROM chosen s
LEFT JOIN {{school_names}} school ON school.sc = s.sc
LEFT JOIN tch ON tch.sc = s.sc AND tch.tn = s.cu
LEFT JOIN sup ON sup.sc = s.sc AND sup.sn = s.sn
