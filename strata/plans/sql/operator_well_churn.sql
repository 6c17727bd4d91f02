-- Wells gained and lost by each raw operator code between consecutive extracts.
WITH w AS (
    SELECT DISTINCT run_date, OPERATOR_CODE, rtrim(UWI_DISPLAY_FORMAT) AS well_id FROM well_extracts
    WHERE UWI_DISPLAY_FORMAT IS NOT NULL AND rtrim(UWI_DISPLAY_FORMAT) <> ''
),
days AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM well_extracts)),
cur AS (SELECT d.run_date, w.OPERATOR_CODE, w.well_id FROM days d JOIN w ON w.run_date = d.run_date WHERE d.prev IS NOT NULL),
prv AS (SELECT d.run_date, w.OPERATOR_CODE, w.well_id FROM days d JOIN w ON w.run_date = d.prev),
cmp AS (
    SELECT coalesce(c.run_date, p.run_date) AS run_date,
           CASE WHEN c.well_id IS NOT NULL THEN c.OPERATOR_CODE ELSE p.OPERATOR_CODE END AS OPERATOR_CODE,
           c.well_id IS NOT NULL AND p.well_id IS NULL AS gained,
           c.well_id IS NULL AND p.well_id IS NOT NULL AS lost
    FROM cur c FULL OUTER JOIN prv p
      ON c.run_date = p.run_date AND c.well_id = p.well_id AND c.OPERATOR_CODE IS NOT DISTINCT FROM p.OPERATOR_CODE
)
SELECT run_date, OPERATOR_CODE, count(*) FILTER (WHERE gained) AS gained, count(*) FILTER (WHERE lost) AS lost
FROM cmp GROUP BY ALL HAVING count(*) FILTER (WHERE gained) > 0 OR count(*) FILTER (WHERE lost) > 0
