-- The sorted `words` of each distinct `name` in the caller's table `names`.
SELECT name, list_sort(list_distinct(regexp_extract_all(
    lower(regexp_replace(name, '[\x80-\xff]', '', 'g')), '[\pL\pN]+'))) AS words
FROM (SELECT DISTINCT name FROM names WHERE name IS NOT NULL)
