-- Count and share of current wells by status code.
SELECT WellStatCode, count(*) AS wells, count(*) / sum(count(*)) OVER () AS share
FROM well_versions WHERE Is_Current GROUP BY 1
