SELECT
    s.sc, s.sn, s.id,
    CASE
        WHEN s.del <> 0 THEN 'deleted'
        WHEN s.gr IN (14, 17, 18) THEN 'grade'
        WHEN s.sp IN ('K', 'N') THEN 'special_program'
        WHEN s.del IS NULL OR s.gr IS NULL OR s.sp IS NULL THEN 'null_value'
        ELSE 'superseded'
    END AS reason,
    kept.sc AS kept_sc, kept.sn AS kept_sn
FROM stu s LEFT JOIN {{chosen_student_rows}} kept ON kept.id = s.id
WHERE kept.id IS NULL OR kept.sc <> s.sc OR kept.sn <> s.sn
