WITH orders AS (
    SELECT call_id, min(seq) AS turn, first(partner_id ORDER BY seq) AS brewery,
           first(warehouse_id ORDER BY seq) AS site,
           first(exchange_rate ORDER BY seq) AS rate, first(request_date ORDER BY seq) AS ordered_on,
           sum(quantity * price_usd) AS usd, sum(quantity) AS received_qty
    FROM (SELECT DISTINCT * FROM request_log WHERE kind = 'buy') LEFT JOIN beer USING (beer_id)
    GROUP BY call_id
    HAVING count(*) = count(DISTINCT beer_id) FILTER (beer_name IS NOT NULL AND quantity > 0 AND price_usd > 0)
), booked AS (
    SELECT *, if(abs(usd * 100) % 2 = 0.5, trunc(usd, 2), round(usd, 2)) AS total_usd,
           total_usd * rate AS rub, total_usd * 0.5 AS half
    FROM orders
    WHERE rate > 0 AND site IN (SELECT warehouse_id FROM warehouse)
      AND brewery IN (SELECT partner_id FROM partner WHERE kind = 'brewery')
)
SELECT call_id, (SELECT coalesce(max(contract_id), 0) FROM contract) + row_number() OVER (ORDER BY turn) AS contract_id,
       total_usd, if(abs(rub * 100) % 2 = 0.5, trunc(rub, 2), round(rub, 2)) AS total_rub,
       if(abs(half * 100) % 2 = 0.5, trunc(half, 2), round(half, 2)) AS instalment_usd,
       ordered_on + 30 AS first_due, ordered_on + 60 AS second_due, received_qty
FROM booked
