-- Well ids repeated within one extract and their distinct versions.
WITH w AS (
    SELECT *, rtrim(UWI_DISPLAY_FORMAT) AS well_id FROM well_extracts
    WHERE UWI_DISPLAY_FORMAT IS NOT NULL AND rtrim(UWI_DISPLAY_FORMAT) <> ''
)
SELECT run_date, well_id, count(*) AS rows,
       count(DISTINCT (UWI_DISPLAY_FORMAT, KEY_LIST_OF_WELLS, UPDATE_FLAG, WELL_NAME, FIELD_CODE, POOL_CODE, OS_AREA_CODE, OS_DEP_CODE, LICENSE_NO, LICENCE_STATUS, LICENSE_ISSUE_DATE, LICENSEE_CODE, AGENT_CODE, OPERATOR_CODE, FIN_DRL_DATE, WELL_TOTAL_DEPTH, WELL_STAT_CODE, WELL_STAT_DATE, FLUID_SHORT_DESC, MODE_SHORT_DESC, TYPE_SHORT_DESC, STRUCTURE_SHORT_DESC, SCHEME_TYPE, SCHEME_SUB_TYPE)) AS distinct_rows
FROM w GROUP BY run_date, well_id HAVING count(*) > 1
