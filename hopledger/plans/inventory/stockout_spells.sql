WITH RECURSIVE lines AS (
    SELECT warehouse_id, beer_id, invoice_date AS day, quantity AS net
    FROM (SELECT DISTINCT * FROM invoice_line) WHERE quantity > 0
    UNION ALL
    SELECT warehouse_id, beer_id, transfer_date, -quantity FROM (SELECT DISTINCT * FROM transfer_line) WHERE quantity > 0
), days AS MATERIALIZED (
    SELECT warehouse_id, beer_id, day, sum(net) AS net,
           row_number() OVER (PARTITION BY warehouse_id, beer_id ORDER BY day) AS n
    FROM lines WHERE day <= DATE '2026-09-30' GROUP BY warehouse_id, beer_id, day
), walk AS (
    SELECT warehouse_id, beer_id, n, day, greatest(net, 0) AS balance, greatest(-net, 0) AS shortfall,
           CASE WHEN net <= 0 THEN day END AS start_date
    FROM days WHERE n = 1
    UNION ALL
    SELECT d.warehouse_id, d.beer_id, d.n, d.day, greatest(balance + net, 0), greatest(-balance - net, 0),
           CASE WHEN balance + net <= 0 THEN coalesce(start_date, d.day) END
    FROM walk w JOIN days d ON d.warehouse_id = w.warehouse_id AND d.beer_id = w.beer_id AND d.n = w.n + 1
), spells AS (
    SELECT warehouse_id, beer_id, start_date, max(n) + 1 AS n, sum(shortfall) AS shortfall_qty
    FROM walk WHERE start_date IS NOT NULL GROUP BY ALL
)
SELECT warehouse_id, beer_id, start_date, day AS restock_date,
       coalesce(day, DATE '2026-10-01') - start_date AS days_out, shortfall_qty
FROM spells LEFT JOIN days USING (warehouse_id, beer_id, n)
