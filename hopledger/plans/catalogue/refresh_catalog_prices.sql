WITH latest AS (
    SELECT beer_id, contract_id, price, price * exchange_rate AS c,
           if(abs(c * 100) % 2 = 0.5, trunc(c, 2), round(c, 2))::DECIMAL(38, 2) AS cost_rub, cost_rub * 1.3 AS w
    FROM contract_item JOIN contract USING (contract_id)
    WHERE kind = 'purchase' AND exchange_rate IS NOT NULL
    QUALIFY contract_id = max(contract_id) OVER (PARTITION BY beer_id)
)
SELECT beer_id, contract_id AS source_contract_id, coalesce(price, b.last_price_usd) AS last_price_usd,
       coalesce(cost_rub, b.last_price_rub) AS last_price_rub,
       coalesce(if(abs(w * 100) % 2 = 0.5, trunc(w, 2), round(w, 2)), b.wholesale_price_rub) AS wholesale_price_rub,
       retail_price_rub
FROM beer b LEFT JOIN latest USING (beer_id)
