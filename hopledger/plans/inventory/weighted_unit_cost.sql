SELECT beer_id, sum(quantity) AS received_qty, round(sum(quantity * price_rub), 2) AS received_rub,
       round(((sum(quantity * price_rub) * 1000000)::HUGEINT // nullif(received_qty * 1000, 0)::HUGEINT) * 0.001, 2)
           AS unit_cost_rub
FROM (SELECT DISTINCT * FROM invoice_line)
GROUP BY beer_id
