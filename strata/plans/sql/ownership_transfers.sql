-- Licensees gained and lost per operator and date after the first load.
WITH f AS (SELECT min(Effective_From) AS first FROM operator_versions),
ev AS (
    SELECT OperatorCode, LicenseeCode, Effective_From AS d, 1 AS x FROM operator_versions WHERE LicenseeCode IS NOT NULL
    UNION ALL
    SELECT OperatorCode, LicenseeCode, Effective_To, -1 FROM operator_versions
    WHERE LicenseeCode IS NOT NULL AND Effective_To IS NOT NULL AND Effective_To <> DATE '9999-12-31'
),
net AS (SELECT OperatorCode, LicenseeCode, d, sum(x) AS net FROM ev WHERE d > (SELECT first FROM f) GROUP BY ALL)
SELECT OperatorCode, d AS change_date, count(*) FILTER (WHERE net > 0) AS gained, count(*) FILTER (WHERE net < 0) AS lost
FROM net GROUP BY ALL HAVING count(*) FILTER (WHERE net > 0) > 0 OR count(*) FILTER (WHERE net < 0) > 0
