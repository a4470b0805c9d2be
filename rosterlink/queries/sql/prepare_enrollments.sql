WITH
cells AS (
    SELECT
        source_file, row_no, grade,
        CASE WHEN first_name NOT IN {{missing_markers}} AND last_name NOT IN {{missing_markers}}
            THEN first_name || ' ' || last_name END AS name,
        coalesce(course_location NOT IN {{missing_markers}}, false) AS has_location,
        coalesce(start_date NOT IN {{missing_markers}}, false) AS has_start,
        regexp_replace(
            COLUMNS(['birthdate', 'school_id', 'course_location', 'start_date']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM enrollment_rows
),
date_parts AS (
    SELECT text, regexp_extract(
        text,
        '^(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(\d{4}|\d\d))'
            || '(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)?$',
        ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'h', 'mi', 's']) AS p
    FROM (SELECT birthdate AS text FROM cells UNION SELECT start_date FROM cells)
),
date_numbers AS (
    SELECT
        text,
        try_cast(p.y1 || p.y2 AS INT)
            + CASE WHEN length(p.y2) <> 2 THEN 0 WHEN p.y2 >= '69' THEN 1900 ELSE 2000 END AS y,
        try_cast(p.m1 || p.m2 AS INT) AS m,
        try_cast(p.d1 || p.d2 AS INT) AS d,
        try_cast('0' || p.h AS INT) AS h,
        try_cast('0' || p.mi AS INT) AS mi,
        try_cast('0' || p.s AS INT) AS s
    FROM date_parts
),
dates AS (
    SELECT text, try(make_timestamp(y, m, d, h, mi, s)) AS value
    FROM date_numbers
    WHERE y > 0 AND h < 24 AND mi < 60 AND s < 60
),
number_parts AS (
    SELECT DISTINCT school_id AS text, regexp_extract(
        school_id, '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$', ['sign', 'a', 'b', 'e']) AS p
    FROM cells
),
number_digits AS (
    SELECT
        text, p.sign, p.a || p.b AS digits,
        -- How many of the digits stand before the point once the exponent is applied.
        greatest(0, least(length(digits) + 20, length(p.a) + coalesce(try_cast(p.e AS DOUBLE), 0)))
            ::INT AS point
    FROM number_parts
),
numbers AS (
    SELECT text, try_cast(sign || '0' || rpad(digits, point, '0') AS BIGINT) AS value
    FROM number_digits
    WHERE digits <> '' AND trim(substr(digits, point + 1), '0') = ''
)
SELECT
    source_file, row_no,
    array_to_string(list_transform(
        regexp_extract_all(name, '\pL+|\PL+'),
        lambda run: CASE WHEN regexp_matches(run, '\pL')
            THEN upper(run[1]) || lower(run[2:]) ELSE run END), '') AS csv_fullname,
    born.value::DATE AS birthdate,
    numbers.value AS school_id,
    CASE
        WHEN regexp_full_match(grade, '-1|\d|10') THEN try_cast(grade AS BIGINT)
        WHEN grade = '0K' THEN 0
        WHEN grade IN ('00JK', '-1JK') THEN -1
    END AS csv_gr,
    CASE WHEN has_location THEN nullif(course_location, 'nan') END AS course_location,
    started.value AS start_ts,
    has_start AND started.value IS NULL AS bad_start
FROM cells
LEFT JOIN dates born ON born.text = cells.birthdate
LEFT JOIN dates started ON started.text = cells.start_date
LEFT JOIN numbers ON numbers.text = cells.school_id
