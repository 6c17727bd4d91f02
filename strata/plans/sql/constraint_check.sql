-- Constraint violation counts of staging (earliest day) and the stored gold tables.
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
lens AS (
    SELECT * FROM (VALUES ('WellID', 30), ('WellKeyID', 20), ('WellName', 50), ('FieldCode', 10), ('PoolCode', 10),
        ('LicenceNumber', 15), ('LicenceStatus', 20), ('LicenseeCode', 10), ('OperatorCode', 10), ('WellStatCode', 15),
        ('FluidDesc', 25), ('ModeDesc', 25), ('TypeDesc', 25), ('StructureDesc', 25), ('BatchID', 50)) t(c, n)
),
staged AS (
    SELECT c AS column_name, count(*) FILTER (WHERE length(rtrim(v)) > n) AS violations
    FROM (UNPIVOT (SELECT WellID, WellKeyID, WellName, FieldCode, PoolCode, LicenceNumber, LicenceStatus, LicenseeCode,
                          OperatorCode, WellStatCode, FluidDesc, ModeDesc, TypeDesc, StructureDesc, BatchID FROM silver)
          ON COLUMNS(*) INTO NAME c VALUE v) u
    JOIN lens USING (c) GROUP BY c
),
dup AS (SELECT 1)
SELECT 'staging' AS table_name, 'max_length' AS rule, l.c AS column_name, coalesce(s.violations, 0) AS violations
FROM lens l LEFT JOIN staged s ON s.column_name = l.c
UNION ALL SELECT 'operator_versions', 'not_null', 'OperatorCode', count(*) FILTER (WHERE OperatorCode IS NULL) FROM operator_versions
UNION ALL SELECT 'operator_versions', 'not_null', 'Effective_From', count(*) FILTER (WHERE Effective_From IS NULL) FROM operator_versions
UNION ALL SELECT 'operator_versions', 'not_null', 'Is_Current', count(*) FILTER (WHERE Is_Current IS NULL) FROM operator_versions
UNION ALL SELECT 'operator_versions', 'unique', 'Operator_SK', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM operator_versions WHERE Operator_SK IS NOT NULL GROUP BY Operator_SK)
UNION ALL SELECT 'well_versions', 'not_null', 'WellID', count(*) FILTER (WHERE WellID IS NULL) FROM well_versions
UNION ALL SELECT 'well_versions', 'not_null', 'Effective_From', count(*) FILTER (WHERE Effective_From IS NULL) FROM well_versions
UNION ALL SELECT 'well_versions', 'not_null', 'Is_Current', count(*) FILTER (WHERE Is_Current IS NULL) FROM well_versions
UNION ALL SELECT 'well_versions', 'unique', 'Well_SK', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM well_versions WHERE Well_SK IS NOT NULL GROUP BY Well_SK)
UNION ALL SELECT 'licence_statuses', 'not_null', 'LicenceStatus', count(*) FILTER (WHERE LicenceStatus IS NULL) FROM licence_statuses
UNION ALL SELECT 'licence_statuses', 'unique', 'LicenceStatus', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM licence_statuses WHERE LicenceStatus IS NOT NULL GROUP BY LicenceStatus)
UNION ALL SELECT 'licence_statuses', 'unique', 'LicenceStatus_SK', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM licence_statuses WHERE LicenceStatus_SK IS NOT NULL GROUP BY LicenceStatus_SK)
UNION ALL SELECT 'well_types', 'unique', 'WellType_SK', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM well_types WHERE WellType_SK IS NOT NULL GROUP BY WellType_SK)
UNION ALL SELECT 'oil_prices', 'not_null', 'PriceDate', count(*) FILTER (WHERE PriceDate IS NULL) FROM oil_prices
UNION ALL SELECT 'oil_prices', 'not_null', 'OilPrice_USD', count(*) FILTER (WHERE OilPrice_USD IS NULL) FROM oil_prices
UNION ALL SELECT 'oil_prices', 'unique', 'PriceDate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM oil_prices WHERE PriceDate IS NOT NULL GROUP BY PriceDate)
UNION ALL SELECT 'oil_prices', 'unique', 'OilPrice_SK', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM oil_prices WHERE OilPrice_SK IS NOT NULL GROUP BY OilPrice_SK)
