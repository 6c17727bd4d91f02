-- The renamed licensee's versions after the operator merge of the earliest day.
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
    FROM (SELECT * FROM well_extracts WHERE run_date = (SELECT min(run_date) FROM well_extracts))) r
    WHERE NOT null_uwi AND issue_len = 8 AND depth >= 0
),
pick AS (
    SELECT OperatorCode AS o, min(LicenseeCode) AS l FROM silver
    WHERE OperatorCode IS NOT NULL AND rtrim(OperatorCode) <> ''
    GROUP BY OperatorCode ORDER BY count(*) DESC, OperatorCode LIMIT 1
),
renamed AS (
    SELECT s.OperatorCode,
           CASE WHEN s.OperatorCode = p.o AND s.LicenseeCode = p.l THEN 'NEWCO' ELSE s.LicenseeCode END AS LicenseeCode
    FROM silver s, pick p
),
pairs AS (
    SELECT DISTINCT rtrim(OperatorCode) AS op, rtrim(LicenseeCode) AS lic FROM renamed
    WHERE OperatorCode IS NOT NULL AND rtrim(OperatorCode) <> ''
),
dim AS (
    SELECT v.*, Is_Current AND EXISTS (
        SELECT 1 FROM pairs WHERE pairs.op = rtrim(v.OperatorCode)
          AND coalesce(pairs.lic, '') <> coalesce(rtrim(v.LicenseeCode), '')) AS expire
    FROM operator_versions v
),
after AS (
    SELECT OperatorCode, LicenseeCode, Is_Current AND NOT expire AS Is_Current, Effective_From,
           CASE WHEN expire THEN (SELECT min(run_date) FROM well_extracts) ELSE Effective_To END AS Effective_To
    FROM dim
),
inserted AS (
    SELECT op AS OperatorCode, lic AS LicenseeCode, true AS Is_Current, (SELECT min(run_date) FROM well_extracts) AS Effective_From,
           DATE '9999-12-31' AS Effective_To
    FROM pairs WHERE NOT EXISTS (
        SELECT 1 FROM after a WHERE a.Is_Current AND a.OperatorCode = pairs.op AND a.LicenseeCode = pairs.lic)
)
SELECT x.* FROM (SELECT * FROM after UNION ALL SELECT * FROM inserted) x, pick p
WHERE x.OperatorCode = p.o AND x.LicenseeCode IN (p.l, 'NEWCO')
ORDER BY LicenseeCode, Effective_From
