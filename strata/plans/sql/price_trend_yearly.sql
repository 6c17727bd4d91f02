-- Mean, minimum and maximum price per year.
SELECT CAST(year(PriceDate) AS INTEGER) AS year, count(*) AS days, CAST(sum(OilPrice_USD) AS DOUBLE) / count(OilPrice_USD) AS avg_price, min(OilPrice_USD) AS min_price, max(OilPrice_USD) AS max_price
FROM oil_prices GROUP BY 1
