-- Bronze, silver and quarantine rows per run date, and the gap.
WITH r AS (SELECT *,
        CASE WHEN regexp_full_match(trim(WELL_TOTAL_DEPTH), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(WELL_TOTAL_DEPTH) AS DECIMAL(10,2)) END AS depth,
        (UWI_DISPLAY_FORMAT IS NULL OR rtrim(UWI_DISPLAY_FORMAT) = '') AS null_uwi,
        length(rtrim(LICENSE_ISSUE_DATE)) AS issue_len
    FROM well_extracts),
c AS (
    SELECT run_date, count(*) AS bronze_rows,
           count(*) FILTER (WHERE coalesce(NOT null_uwi AND issue_len = 8 AND depth >= 0, false)) AS silver_rows,
           count(*) FILTER (WHERE (null_uwi OR (LICENSE_ISSUE_DATE IS NOT NULL AND issue_len <> 8) OR coalesce(depth < 0, false))) AS quarantine_rows
    FROM r GROUP BY run_date
)
SELECT run_date, bronze_rows, silver_rows, quarantine_rows,
       bronze_rows - silver_rows - quarantine_rows AS gap_rows,
       bronze_rows - silver_rows - quarantine_rows = 0 AS balanced
FROM c
