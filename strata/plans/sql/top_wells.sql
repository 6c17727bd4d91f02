-- The ten deepest current wells.
SELECT CAST(row_number() OVER (ORDER BY WellTotalDepth DESC, WellID, Well_SK) AS INTEGER) AS rank,
       Well_SK, WellID, WellName, OperatorCode, WellTotalDepth
FROM well_versions WHERE Is_Current AND WellTotalDepth IS NOT NULL
ORDER BY WellTotalDepth DESC, WellID, Well_SK LIMIT 10
