-- Trailing 30-calendar-day mean price per price date.
SELECT a.PriceDate, a.OilPrice_USD AS price,
       CAST(sum(b.OilPrice_USD) AS DOUBLE) / count(b.OilPrice_USD) AS ma_30d,
       count(b.OilPrice_USD) AS days_in_window
FROM oil_prices a JOIN oil_prices b ON b.PriceDate BETWEEN a.PriceDate - 29 AND a.PriceDate
GROUP BY a.PriceDate, a.OilPrice_USD
