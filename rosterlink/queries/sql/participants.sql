-- Every linked student, and whether all their rows were linked by number against the name.
SELECT id, bool_and(match_type = 'School ID' AND score <= 85) AS by_number_only
FROM {{match_enrollments}}
WHERE id IS NOT NULL
GROUP BY id
