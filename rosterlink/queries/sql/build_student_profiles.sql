WITH codes AS (SELECT * FROM cod WHERE tc = 'STU')
SELECT
    s.id, s.ln, s.fn, s.bd::DATE AS bd, s.sc, school.nm, s.gr, s.ad, s.cy, s.st, s.zc, s.tl, s.cl,
    s.pg, s.pem, s.sem, s.sn, s.mn, s.gn, s.fna, s.lna,
    CASE WHEN s.gr >= 6 THEN tch.te ELSE '' END AS counselor,
    s.u11,
    (SELECT de FROM codes WHERE fc = 'LF' AND cd = s.lf) AS ell,
    s.gg, s.ggn, s.tg, s.ld, s.lf, s.sp, s.cid,
    (SELECT de FROM codes WHERE fc = 'EC' AND cd = sup.ard) AS resolved_race,
    (SELECT de FROM codes WHERE fc = 'HL' AND cd = s.hl) AS home_lang,
    (SELECT de FROM codes WHERE fc = 'HL' AND cd = s.cl) AS con_lang
FROM {{chosen_student_rows}} s
LEFT JOIN {{school_names}} school ON school.sc = s.sc
LEFT JOIN tch ON tch.sc = s.sc AND tch.tn = s.cu
LEFT JOIN sup ON sup.sc = s.sc AND sup.sn = s.sn
