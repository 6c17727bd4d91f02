-- Every row of the earliest run date that silver does not keep.
SELECT UWI_DISPLAY_FORMAT AS WellID, WELL_NAME AS WellName, LICENSE_NO AS LicenceNumber,
        LICENCE_STATUS AS LicenceStatus, LICENSE_ISSUE_DATE AS LicenceIssueDate, OPERATOR_CODE AS OperatorCode,
        WELL_TOTAL_DEPTH AS WellTotalDepth, CASE WHEN null_uwi THEN 'NULL_UWI' WHEN LICENSE_ISSUE_DATE IS NOT NULL AND issue_len <> 8 THEN 'INVALID_DATE' WHEN depth < 0 THEN 'NEGATIVE_DEPTH' ELSE 'OTHER' END AS RejectReason,
        CAST(run_date AS TIMESTAMP) + INTERVAL 1 HOUR AS QuarantineDate
FROM (SELECT *,
        CASE WHEN regexp_full_match(trim(WELL_TOTAL_DEPTH), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(WELL_TOTAL_DEPTH) AS DECIMAL(10,2)) END AS depth,
        (UWI_DISPLAY_FORMAT IS NULL OR rtrim(UWI_DISPLAY_FORMAT) = '') AS null_uwi,
        length(rtrim(LICENSE_ISSUE_DATE)) AS issue_len
    FROM (SELECT * FROM well_extracts WHERE run_date = (SELECT min(run_date) FROM well_extracts))) r
WHERE NOT coalesce(NOT null_uwi AND issue_len = 8 AND depth >= 0, false)
