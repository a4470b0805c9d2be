WITH markers AS (SELECT list(marker) AS markers FROM {{missing_markers}} AS m (marker))
SELECT
    source_file, row_no, outcome AS reason,
    CASE WHEN NOT list_contains(markers, COLUMNS(e.* EXCLUDE (source_file, row_no, received_at)))
        THEN COLUMNS(e.* EXCLUDE (source_file, row_no, received_at)) END
FROM {{writeback_dry_run}} JOIN enrollment_rows e USING (source_file, row_no), markers
WHERE outcome IN ('no_match', 'bad_start_date')
