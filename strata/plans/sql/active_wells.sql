-- Distinct active wells per field and operator in the latest snapshot.
WITH silver AS (
    SELECT UWI_DISPLAY_FORMAT AS WellID, KEY_LIST_OF_WELLS AS WellKeyID, trim(WELL_NAME) AS WellName,
        FIELD_CODE AS FieldCode, POOL_CODE AS PoolCode, LICENSE_NO AS LicenceNumber, LICENCE_STATUS AS LicenceStatus,
        CASE WHEN regexp_full_match(trim(LICENSE_ISSUE_DATE), '[0-9]{8}') THEN CAST(try_strptime(trim(LICENSE_ISSUE_DATE), '%Y%m%d') AS DATE) END AS LicenceIssueDate,
        LICENSEE_CODE AS LicenseeCode, OPERATOR_CODE AS OperatorCode,
        CASE WHEN regexp_full_match(trim(FIN_DRL_DATE), '[0-9]{8}') THEN CAST(try_strptime(trim(FIN_DRL_DATE), '%Y%m%d') AS DATE) END AS FinDrlDate,
        depth AS WellTotalDepth, WELL_STAT_CODE AS WellStatCode,
        CASE WHEN regexp_full_match(trim(WELL_STAT_DATE), '[0-9]{8}') THEN CAST(try_strptime(trim(WELL_STAT_DATE), '%Y%m%d') AS DATE) END AS WellStatDate,
        CASE WHEN rtrim(FLUID_SHORT_DESC) = 'N/A' THEN NULL ELSE trim(FLUID_SHORT_DESC) END AS FluidDesc,
        CASE WHEN rtrim(MODE_SHORT_DESC) = 'N/A' THEN NULL ELSE trim(MODE_SHORT_DESC) END AS ModeDesc,
        CASE WHEN rtrim(TYPE_SHORT_DESC) = 'N/A' THEN NULL ELSE trim(TYPE_SHORT_DESC) END AS TypeDesc,
        CASE WHEN rtrim(STRUCTURE_SHORT_DESC) = 'N/A' THEN NULL ELSE trim(STRUCTURE_SHORT_DESC) END AS StructureDesc,
        'BATCH_' || strftime(run_date, '%Y-%m-%d') AS BatchID,
        CAST(run_date AS TIMESTAMP) + INTERVAL 1 HOUR AS IngestionDate,
        'WellList.txt' AS SourceFile
    FROM (SELECT *,
        CASE WHEN regexp_full_match(trim(WELL_TOTAL_DEPTH), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(WELL_TOTAL_DEPTH) AS DECIMAL(10,2)) END AS depth,
        (UWI_DISPLAY_FORMAT IS NULL OR rtrim(UWI_DISPLAY_FORMAT) = '') AS null_uwi,
        length(rtrim(LICENSE_ISSUE_DATE)) AS issue_len
    FROM (SELECT * FROM well_extracts WHERE run_date = (SELECT max(run_date) FROM well_extracts))) r
    WHERE NOT null_uwi AND issue_len = 8 AND depth >= 0
),
snap AS (SELECT WellID, OperatorCode, LicenceStatus, FluidDesc, ModeDesc, FieldCode, WellTotalDepth,
                (SELECT max(run_date) FROM well_extracts) AS SnapshotDate
         FROM silver WHERE WellID IS NOT NULL)
SELECT FieldCode, OperatorCode, count(DISTINCT rtrim(WellID)) AS active_wells
FROM snap WHERE ModeDesc IN ('FLOW', 'PUMP') GROUP BY ALL
