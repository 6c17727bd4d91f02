-- Leader, leader's share and Herfindahl index of operatorship per day.
WITH w AS (
    SELECT run_date, OPERATOR_CODE AS op, count(DISTINCT rtrim(UWI_DISPLAY_FORMAT)) AS n FROM well_extracts
    WHERE UWI_DISPLAY_FORMAT IS NOT NULL AND rtrim(UWI_DISPLAY_FORMAT) <> ''
      AND OPERATOR_CODE IS NOT NULL AND rtrim(OPERATOR_CODE) <> ''
    GROUP BY ALL
),
t AS (SELECT run_date, sum(n) AS total, count(*) AS operators FROM w GROUP BY run_date),
top AS (SELECT run_date, op, n, row_number() OVER (PARTITION BY run_date ORDER BY n DESC, op) AS rn FROM w)
SELECT t.run_date, t.operators, top.op AS top_operator, top.n / t.total AS top_share,
       (SELECT sum((w.n / t.total) ^ 2) FROM w WHERE w.run_date = t.run_date) AS hhi
FROM t JOIN top ON top.run_date = t.run_date AND top.rn = 1
