-- Rows, NULLs, blanks, distinct values and greatest length of every column of every extract.
WITH v AS (
    SELECT run_date, column_name, value
    FROM well_extracts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
)
SELECT run_date, column_name, count(*) AS total_rows, count(*) FILTER (WHERE value IS NULL) AS null_rows,
       count(*) FILTER (WHERE rtrim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
       max(length(rtrim(value, ' '))) AS max_length
FROM v GROUP BY ALL
