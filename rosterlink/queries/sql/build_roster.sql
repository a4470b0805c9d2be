SELECT id, sc, nm, ln, fn, gr, bd::DATE AS bd, pem, sem, ad, cy, st, zc, fn || ' ' || ln AS fullname
FROM {{chosen_student_rows}} LEFT JOIN {{school_names}} USING (sc)
