WITH rates AS (
    SELECT request_date AS rate_date, arg_max(exchange_rate, seq) AS rate
    FROM request_log
    WHERE kind = 'rate' AND exchange_rate > 0
    GROUP BY request_date
), items AS (
    SELECT contract_id, beer_id, price, rate_date, rate, last_price_usd * rate AS c,
           if(abs(c * 100) % 2 = 0.5, trunc(c, 2), round(c, 2))::DECIMAL(38, 2) * 1.3 AS w
    FROM contract
    ASOF LEFT JOIN rates ON contract_date >= rate_date
    JOIN contract_item USING (contract_id)
    LEFT JOIN beer USING (beer_id)
    WHERE kind = 'delivery'
)
SELECT contract_id, beer_id, rate_date, rate AS exchange_rate,
       if(abs(w * 100) % 2 = 0.5, trunc(w, 2), round(w, 2)) AS wholesale_rub, price - wholesale_rub AS price_gap_rub
FROM items
