-- Quarantined rows per run date and reason.
WITH r AS (SELECT *,
        CASE WHEN regexp_full_match(trim(WELL_TOTAL_DEPTH), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(WELL_TOTAL_DEPTH) AS DECIMAL(10,2)) END AS depth,
        (UWI_DISPLAY_FORMAT IS NULL OR rtrim(UWI_DISPLAY_FORMAT) = '') AS null_uwi,
        length(rtrim(LICENSE_ISSUE_DATE)) AS issue_len
    FROM well_extracts)
SELECT run_date, CASE WHEN null_uwi THEN 'NULL_UWI' WHEN LICENSE_ISSUE_DATE IS NOT NULL AND issue_len <> 8 THEN 'INVALID_DATE' WHEN depth < 0 THEN 'NEGATIVE_DEPTH' ELSE 'OTHER' END AS RejectReason, count(*) AS rejected
FROM r WHERE (null_uwi OR (LICENSE_ISSUE_DATE IS NOT NULL AND issue_len <> 8) OR coalesce(depth < 0, false))
GROUP BY ALL
