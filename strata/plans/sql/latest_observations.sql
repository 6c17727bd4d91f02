-- All records of the crude series in the latest run.
WITH pages AS (SELECT * FROM price_responses WHERE status_code = 200 AND json_valid(body)),
flat AS (
    SELECT response_id, run_date, series_id, page, fetched_at, position,
           json_extract_string(rec, '$."period"') AS "period",
           json_extract_string(rec, '$."duoarea"') AS "duoarea",
           json_extract_string(rec, '$."area-name"') AS "area-name",
           json_extract_string(rec, '$."product"') AS "product",
           json_extract_string(rec, '$."product-name"') AS "product-name",
           json_extract_string(rec, '$."process"') AS "process",
           json_extract_string(rec, '$."process-name"') AS "process-name",
           json_extract_string(rec, '$."series"') AS "series",
           json_extract_string(rec, '$."series-description"') AS "series-description",
           json_extract_string(rec, '$."value"') AS "value",
           json_extract_string(rec, '$."units"') AS "units"
    FROM (SELECT response_id, run_date, series_id, page, fetched_at,
                 generate_subscripts(CAST(json_extract(body, '$.response.data') AS JSON[]), 1) - 1 AS position,
                 unnest(CAST(json_extract(body, '$.response.data') AS JSON[])) AS rec
          FROM pages)
),
latest AS (
    SELECT period, value, "series-description", "product-name", units,
           CAST(run_date AS TIMESTAMP) + INTERVAL 1 HOUR AS IngestionDate
    FROM flat WHERE run_date = (SELECT max(run_date) FROM price_responses) AND series_id = 'RCSP0001'
)
SELECT * FROM latest
