WITH costs AS (
    SELECT beer_id,
           round(((sum(quantity * price_rub) * 1000000)::HUGEINT // nullif(sum(quantity) * 1000, 0)::HUGEINT) * 0.001,
               2)
               AS unit_cost
    FROM (SELECT DISTINCT * FROM invoice_line)
    GROUP BY beer_id
)
SELECT warehouse_id, coalesce(sum(quantity), 0) AS stock_qty, count(*) FILTER (quantity > 0) AS beer_count,
       capacity - stock_qty AS free_qty,
       round(((stock_qty * 10000000)::HUGEINT // nullif(capacity * 100, 0)::HUGEINT) * 0.001, 2) AS used_pct,
       round(coalesce(sum(quantity * unit_cost), 0), 2) AS stock_value_rub
FROM warehouse LEFT JOIN warehouse_stock USING (warehouse_id) LEFT JOIN costs USING (beer_id)
GROUP BY warehouse_id, capacity
