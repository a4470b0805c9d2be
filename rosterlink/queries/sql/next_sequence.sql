SELECT id, max(sq) AS last_sq, coalesce(max(sq) + 1, 1) AS next_sq
FROM {{chosen_student_rows}} LEFT JOIN pgm ON pid = id
GROUP BY id
