WITH lines AS (
    SELECT DISTINCT request_log.* EXCLUDE (price_rub), beer_name IS NOT NULL AND quantity > 0 AS is_good,
           coalesce(nullif(wholesale_price_rub, 0), 300.00) AS price_rub
    FROM request_log LEFT JOIN beer USING (beer_id)
    WHERE kind = 'sell'
), orders AS (
    SELECT call_id, min(seq) AS turn, first(partner_id ORDER BY seq) AS venue, first(warehouse_id ORDER BY seq) AS site,
           round(sum(quantity * price_rub), 2) AS prepayment_rub
    FROM lines
    GROUP BY call_id
    HAVING count(*) = count(DISTINCT beer_id) FILTER (is_good)
)
SELECT call_id, l.beer_id,
       (SELECT coalesce(max(contract_id), 0) FROM contract) + dense_rank() OVER (ORDER BY turn) AS contract_id,
       l.quantity, price_rub, prepayment_rub,
       CASE WHEN s.quantity IS NOT NULL
            THEN greatest(s.quantity - sum(l.quantity) OVER (PARTITION BY site, l.beer_id ORDER BY turn), 0)
       END AS stock_after
FROM lines l
JOIN orders USING (call_id)
LEFT JOIN warehouse_stock s ON s.warehouse_id = site AND s.beer_id = l.beer_id
WHERE site IN (SELECT warehouse_id FROM warehouse) AND venue IN (SELECT partner_id FROM partner WHERE kind = 'venue')
