-- Rows ingested, rejects by reason and the multi-licensee operator share per day.
WITH r AS (SELECT *,
        CASE WHEN regexp_full_match(trim(WELL_TOTAL_DEPTH), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(WELL_TOTAL_DEPTH) AS DECIMAL(10,2)) END AS depth,
        (UWI_DISPLAY_FORMAT IS NULL OR rtrim(UWI_DISPLAY_FORMAT) = '') AS null_uwi,
        length(rtrim(LICENSE_ISSUE_DATE)) AS issue_len
    FROM well_extracts),
q AS (
    SELECT run_date, count(*) AS rows_ingested,
           count(*) FILTER (WHERE null_uwi) AS null_uwi,
           count(*) FILTER (WHERE NOT null_uwi AND LICENSE_ISSUE_DATE IS NOT NULL AND issue_len <> 8) AS invalid_date,
           count(*) FILTER (WHERE NOT null_uwi AND NOT (LICENSE_ISSUE_DATE IS NOT NULL AND issue_len <> 8) AND depth < 0) AS negative_depth
    FROM r GROUP BY run_date
),
ops AS (SELECT count(DISTINCT OperatorCode) AS operators FROM operator_versions WHERE Is_Current),
multi AS (SELECT count(*) AS m FROM (SELECT OperatorCode FROM operator_versions WHERE Is_Current GROUP BY OperatorCode
                                     HAVING count(DISTINCT rtrim(LicenseeCode)) > 1))
SELECT q.*, ops.operators, multi.m AS multi_licensee_operators,
       CASE WHEN ops.operators > 0 THEN multi.m / ops.operators END AS multi_licensee_share
FROM q, ops, multi
