-- The newest valid price of every series from its latest fetched response.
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
points AS (
    SELECT *, CASE WHEN regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(period), '%Y-%m-%d') AS DATE) END AS price_date, TRY_CAST(trim(value) AS DECIMAL(10,2)) AS cents
    FROM flat
    WHERE CASE WHEN regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(period), '%Y-%m-%d') AS DATE) END IS NOT NULL AND regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
),
ranked AS (
    SELECT series_id, price_date, TRY_CAST(trim(value) AS DECIMAL(30,10)) AS exact, fetched_at,
           row_number() OVER (PARTITION BY series_id ORDER BY price_date DESC, fetched_at DESC,
                              TRY_CAST(trim(value) AS DECIMAL(30,10)) DESC) AS rn
    FROM points
)
SELECT series_id, price_date, CAST(exact AS DECIMAL(10,2)) AS value, fetched_at FROM ranked WHERE rn = 1
