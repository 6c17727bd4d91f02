-- The nearest other flowing or pumping well on the same meridian, by comparing all pairs.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rtrim(WellID)
        ORDER BY WellStatDate DESC NULLS LAST, WellKeyID DESC NULLS LAST,
                 WellID NULLS FIRST, WellKeyID NULLS FIRST, WellName NULLS FIRST, FieldCode NULLS FIRST,
                 PoolCode NULLS FIRST, LicenceNumber NULLS FIRST, LicenceStatus NULLS FIRST,
                 LicenceIssueDate NULLS FIRST, LicenseeCode NULLS FIRST, OperatorCode NULLS FIRST,
                 FinDrlDate NULLS FIRST, WellTotalDepth NULLS FIRST, WellStatCode NULLS FIRST,
                 WellStatDate NULLS FIRST, FluidDesc NULLS FIRST, ModeDesc NULLS FIRST, TypeDesc NULLS FIRST,
                 StructureDesc NULLS FIRST) AS rn
    FROM silver
),
parts AS (
    SELECT rtrim(WellID, ' ') AS id, OperatorCode, WellTotalDepth, ModeDesc,
           regexp_extract(rtrim(WellID, ' '), '(?s)^.../([0-9]{2})-([0-9]{2})-([0-9]{3})-([0-9]{2})W([0-9])/[0-9]$', ['lot', 'section', 'town', 'range', 'meridian']) AS p
    FROM ranked WHERE rn = 1 AND regexp_full_match(rtrim(WellID, ' '), '(?s).../[0-9]{2}-[0-9]{2}-[0-9]{3}-[0-9]{2}W[0-9]/[0-9]')
),
numbered AS (
    SELECT *, CAST(p.lot AS INT) - 1 AS l, CAST(p.section AS INT) - 1 AS s FROM parts
    WHERE CAST(p.lot AS INT) BETWEEN 1 AND 16 AND CAST(p.section AS INT) BETWEEN 1 AND 36
),
placed AS (
    SELECT *, p.meridian AS m,
           6 * CAST(p.range AS INT) + CASE WHEN (s // 6) % 2 = 0 THEN s % 6 ELSE 5 - s % 6 END
             + (CASE WHEN (l // 4) % 2 = 0 THEN l % 4 ELSE 3 - l % 4 END) / 4 AS west,
           6 * CAST(p.town AS INT) + s // 6 + (l // 4) / 4 AS north
    FROM numbered
)
SELECT w.id AS WellID, o.id AS nearest_well, sqrt((w.west - o.west) ** 2 + (w.north - o.north) ** 2) AS miles,
       o.OperatorCode AS nearest_operator, o.WellTotalDepth AS nearest_depth
FROM placed w LEFT JOIN placed o ON o.m = w.m AND o.id <> w.id AND o.ModeDesc IN ('FLOW', 'PUMP')
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY (w.west - o.west) ** 2 + (w.north - o.north) ** 2, o.id) = 1
