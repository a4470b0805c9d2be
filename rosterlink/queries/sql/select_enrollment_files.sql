WITH
folded AS (
    SELECT
        file_path, NOT contains(file_path, '/') AS on_top,
        translate(file_path, 'ENROLMTCSV', 'enrolmtcsv') AS name
    FROM inbox_files
),
marked AS (
    SELECT
        file_path,
        on_top AND contains(name, 'enrollment') AND ends_with(name, '.csv') AS for_loader,
        on_top AND starts_with(file_path, 'enrollment_') AND ends_with(file_path, '.csv') for_sweep,
        on_top AND starts_with(name, 'enrollment') AND ends_with(name, '.csv') AS for_live,
        file_path IN (SELECT path FROM {{ledger_entries}}) AS ledgered
    FROM folded
)
SELECT *, CASE WHEN for_loader AND NOT ledgered
    THEN row_number() OVER (PARTITION BY for_loader, ledgered ORDER BY file_path) END pending_order
FROM marked
