-- The eleven labelled row counts after a load of the latest day.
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
), pages AS (SELECT * FROM price_responses WHERE status_code = 200 AND json_valid(body)),
flat AS (
    SELECT response_id, run_date, series_id, page, fetched_at, position,
           json_extract_string(rec, '$."period"') AS "period",
           json_extract_string(rec, '$."duoarea"') AS "duoarea",
           json_extract_string(rec, '$."area-name"') AS "area-name",
           json_extract_string(rec, '$."product"') AS "product",
           json_extract_string(rec, '$."product-name"') AS "product-name",
           json_extract_string(rec, '$."process"') AS "process",
           json_extract_string(rec, '$."process-name"') AS "process-name",
           json_extract_string(rec, '$."series"') AS "series",
           json_extract_string(rec, '$."series-description"') AS "series-description",
           json_extract_string(rec, '$."value"') AS "value",
           json_extract_string(rec, '$."units"') AS "units"
    FROM (SELECT response_id, run_date, series_id, page, fetched_at,
                 generate_subscripts(CAST(json_extract(body, '$.response.data') AS JSON[]), 1) - 1 AS position,
                 unnest(CAST(json_extract(body, '$.response.data') AS JSON[])) AS rec
          FROM pages)
),
latest AS (
    SELECT period, value, "series-description", "product-name", units,
           CAST(run_date AS TIMESTAMP) + INTERVAL 1 HOUR AS IngestionDate
    FROM flat WHERE run_date = (SELECT max(run_date) FROM well_extracts) AND series_id = 'RCSP0001'
    ORDER BY period DESC NULLS LAST, fetched_at DESC, response_id, position
)
SELECT 'staging.Silver_Wells' AS TableName, count(*) AS RowCount FROM silver
UNION ALL SELECT 'staging.OilPrice', count(*) FROM latest
UNION ALL SELECT 'gold.Dim_Operator (Total)', count(*) FROM operator_versions
UNION ALL SELECT 'gold.Dim_Operator (Current)', count(*) FILTER (WHERE Is_Current) FROM operator_versions
UNION ALL SELECT 'gold.Dim_Operator (Expired)', count(*) FILTER (WHERE NOT Is_Current) FROM operator_versions
UNION ALL SELECT 'gold.Dim_Well (Total)', count(*) FROM well_versions
UNION ALL SELECT 'gold.Dim_Well (Current)', count(*) FILTER (WHERE Is_Current) FROM well_versions
UNION ALL SELECT 'gold.Dim_LicenceStatus', count(*) FROM licence_statuses
UNION ALL SELECT 'gold.Dim_WellType', count(*) FROM well_types
UNION ALL SELECT 'gold.Fact_OilPrice', count(*) FROM oil_prices
UNION ALL SELECT 'gold.Fact_WellSnapshot', count(*) FROM silver WHERE WellID IS NOT NULL
