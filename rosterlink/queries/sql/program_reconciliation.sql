WITH
provider AS (
    SELECT id, count(*) AS linked FROM {{match_enrollments}} WHERE id IS NOT NULL GROUP BY id
),
district AS (
    SELECT pid AS id, count(*) AS held FROM pgm WHERE cd = 194 AND eed IS NULL GROUP BY pid
)
SELECT
    id,
    CASE WHEN held IS NULL THEN 'provider_only' WHEN linked IS NULL THEN 'district_only' ELSE 'both'
        END AS state,
    coalesce(linked, 0) AS linked_rows,
    coalesce(held, 0) AS open_records,
    id IN (SELECT id FROM {{chosen_student_rows}}) AS on_roster
FROM provider FULL JOIN district USING (id)
