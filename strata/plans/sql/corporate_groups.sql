-- Operators grouped by connected components of shared licensees (reachability by recursion).
WITH RECURSIVE cur AS (SELECT OperatorCode, LicenseeCode FROM operator_versions WHERE Is_Current),
edges AS (
    SELECT OperatorCode AS a, LicenseeCode AS b FROM cur WHERE LicenseeCode IS NOT NULL
    UNION SELECT LicenseeCode, OperatorCode FROM cur WHERE LicenseeCode IS NOT NULL
),
reach(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
),
comp AS (SELECT node, min(label) AS component FROM reach GROUP BY node),
ops AS (SELECT DISTINCT OperatorCode FROM cur WHERE LicenseeCode IS NOT NULL),
labelled AS (SELECT o.OperatorCode, coalesce(c.component, o.OperatorCode) AS component
             FROM ops o LEFT JOIN comp c ON c.node = o.OperatorCode),
groups AS (SELECT component, min(OperatorCode) AS group_id, count(*) AS group_operators FROM labelled GROUP BY component)
SELECT l.OperatorCode, g.group_id, g.group_operators FROM labelled l JOIN groups g USING (component)
