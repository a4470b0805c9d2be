-- Every enrollment row that has a contact, with the student it is linked to, if any.
SELECT contact_id, id
FROM {{match_enrollments}} JOIN enrollment_rows USING (source_file, row_no)
WHERE contact_id IS NOT NULL
