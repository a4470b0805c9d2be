SELECT cd AS sc, regexp_replace(nm, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS nm
FROM loc
