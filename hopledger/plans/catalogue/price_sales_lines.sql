WITH prices AS (
    SELECT beer_id, coalesce(nullif(wholesale_price_rub, 0), 300.00) AS price,
           nullif(wholesale_price_rub, 0) IS NULL AS default_price
    FROM beer
)
SELECT DISTINCT seq, call_id, beer_id, quantity, price AS price_rub, default_price,
       round(quantity * price, 2)::DECIMAL(38, 2) AS value_rub
FROM request_log LEFT JOIN prices USING (beer_id)
WHERE kind = 'sell'
