-- New, missing, tracked and untracked changes between consecutive extracts.
WITH w AS (
    SELECT *, rtrim(UWI_DISPLAY_FORMAT) AS well_id FROM well_extracts
    WHERE UWI_DISPLAY_FORMAT IS NOT NULL AND rtrim(UWI_DISPLAY_FORMAT) <> ''
),
days AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM well_extracts)),
full_sets AS (
    SELECT run_date, well_id, list_sort(list(DISTINCT (UWI_DISPLAY_FORMAT, KEY_LIST_OF_WELLS, UPDATE_FLAG, WELL_NAME, FIELD_CODE, POOL_CODE, OS_AREA_CODE, OS_DEP_CODE, LICENSE_NO, LICENCE_STATUS, LICENSE_ISSUE_DATE, LICENSEE_CODE, AGENT_CODE, OPERATOR_CODE, FIN_DRL_DATE, WELL_TOTAL_DEPTH, WELL_STAT_CODE, WELL_STAT_DATE, FLUID_SHORT_DESC, MODE_SHORT_DESC, TYPE_SHORT_DESC, STRUCTURE_SHORT_DESC, SCHEME_TYPE, SCHEME_SUB_TYPE)::VARCHAR)) AS full_set,
           list_sort(list(DISTINCT (OPERATOR_CODE, WELL_STAT_CODE, MODE_SHORT_DESC)::VARCHAR)) AS tracked_set
    FROM w GROUP BY run_date, well_id
),
cur AS (SELECT d.run_date, f.well_id, f.full_set, f.tracked_set FROM days d JOIN full_sets f ON f.run_date = d.run_date WHERE d.prev IS NOT NULL),
prv AS (SELECT d.run_date, f.well_id, f.full_set, f.tracked_set FROM days d JOIN full_sets f ON f.run_date = d.prev),
cmp AS (
    SELECT coalesce(c.run_date, p.run_date) AS run_date, coalesce(c.well_id, p.well_id) AS well_id,
           c.full_set AS cf, p.full_set AS pf, c.tracked_set AS ct, p.tracked_set AS pt
    FROM cur c FULL OUTER JOIN prv p ON c.run_date = p.run_date AND c.well_id = p.well_id
)
SELECT run_date, well_id,
       CASE WHEN pf IS NULL THEN 'new' WHEN cf IS NULL THEN 'missing'
            WHEN ct <> pt THEN 'tracked' ELSE 'untracked' END AS change_type
FROM cmp
WHERE pf IS NULL OR cf IS NULL OR cf <> pf
