WITH labelled AS (
    SELECT
        id,
        unnest(['ell', 'resolved_race', 'home_lang', 'con_lang']) AS attribute,
        unnest([ell, resolved_race, home_lang, con_lang]) AS label
    FROM {{build_student_profiles}}
)
SELECT
    attribute, label, count(*) AS students, count(by_number_only) AS participants,
    count(*) FILTER (by_number_only) AS id_only
FROM labelled LEFT JOIN {{participants}} USING (id)
GROUP BY attribute, label
