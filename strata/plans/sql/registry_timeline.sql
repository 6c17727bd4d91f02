-- Records of all extracts with the unbroken series of run dates that hold them equally often.
WITH daily AS (
    SELECT UWI_DISPLAY_FORMAT, KEY_LIST_OF_WELLS, UPDATE_FLAG, WELL_NAME, FIELD_CODE, POOL_CODE, OS_AREA_CODE, OS_DEP_CODE, LICENSE_NO, LICENCE_STATUS, LICENSE_ISSUE_DATE, LICENSEE_CODE, AGENT_CODE, OPERATOR_CODE, FIN_DRL_DATE, WELL_TOTAL_DEPTH, WELL_STAT_CODE, WELL_STAT_DATE, FLUID_SHORT_DESC, MODE_SHORT_DESC, TYPE_SHORT_DESC, STRUCTURE_SHORT_DESC, SCHEME_TYPE, SCHEME_SUB_TYPE, run_date, count(*) AS copies FROM well_extracts GROUP BY ALL
),
days AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS place FROM (SELECT DISTINCT run_date FROM well_extracts)),
series AS (
    SELECT daily.*, place - row_number() OVER (PARTITION BY UWI_DISPLAY_FORMAT, KEY_LIST_OF_WELLS, UPDATE_FLAG, WELL_NAME, FIELD_CODE, POOL_CODE, OS_AREA_CODE, OS_DEP_CODE, LICENSE_NO, LICENCE_STATUS, LICENSE_ISSUE_DATE, LICENSEE_CODE, AGENT_CODE, OPERATOR_CODE, FIN_DRL_DATE, WELL_TOTAL_DEPTH, WELL_STAT_CODE, WELL_STAT_DATE, FLUID_SHORT_DESC, MODE_SHORT_DESC, TYPE_SHORT_DESC, STRUCTURE_SHORT_DESC, SCHEME_TYPE, SCHEME_SUB_TYPE, copies ORDER BY run_date) AS series
    FROM daily JOIN days USING (run_date)
)
SELECT UWI_DISPLAY_FORMAT, KEY_LIST_OF_WELLS, UPDATE_FLAG, WELL_NAME, FIELD_CODE, POOL_CODE, OS_AREA_CODE, OS_DEP_CODE, LICENSE_NO, LICENCE_STATUS, LICENSE_ISSUE_DATE, LICENSEE_CODE, AGENT_CODE, OPERATOR_CODE, FIN_DRL_DATE, WELL_TOTAL_DEPTH, WELL_STAT_CODE, WELL_STAT_DATE, FLUID_SHORT_DESC, MODE_SHORT_DESC, TYPE_SHORT_DESC, STRUCTURE_SHORT_DESC, SCHEME_TYPE, SCHEME_SUB_TYPE, min(run_date) AS first_day, max(run_date) AS last_day, copies
FROM series GROUP BY UWI_DISPLAY_FORMAT, KEY_LIST_OF_WELLS, UPDATE_FLAG, WELL_NAME, FIELD_CODE, POOL_CODE, OS_AREA_CODE, OS_DEP_CODE, LICENSE_NO, LICENCE_STATUS, LICENSE_ISSUE_DATE, LICENSEE_CODE, AGENT_CODE, OPERATOR_CODE, FIN_DRL_DATE, WELL_TOTAL_DEPTH, WELL_STAT_CODE, WELL_STAT_DATE, FLUID_SHORT_DESC, MODE_SHORT_DESC, TYPE_SHORT_DESC, STRUCTURE_SHORT_DESC, SCHEME_TYPE, SCHEME_SUB_TYPE, copies, series
