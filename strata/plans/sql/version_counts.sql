-- Total, current and expired versions per dimension.
SELECT 'operator' AS dimension, count(*) AS total_rows, count(*) FILTER (WHERE Is_Current) AS current_rows,
       count(*) FILTER (WHERE NOT Is_Current) AS expired_rows FROM operator_versions
UNION ALL
SELECT 'well', count(*), count(*) FILTER (WHERE Is_Current), count(*) FILTER (WHERE NOT Is_Current) FROM well_versions
