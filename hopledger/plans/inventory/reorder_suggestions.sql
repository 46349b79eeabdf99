WITH sold AS (
    SELECT beer_id, sum(quantity) AS qty_sold
    FROM (SELECT DISTINCT * FROM transfer_line)
    WHERE transfer_date BETWEEN DATE '2026-01-01' AND DATE '2026-09-30'
    GROUP BY beer_id
), awaited AS (
    SELECT beer_id, greatest(i.quantity - coalesce(sum(l.quantity), 0), 0) AS due
    FROM contract_item i
    JOIN contract USING (contract_id)
    LEFT JOIN (SELECT DISTINCT * FROM invoice_line) l USING (contract_id, beer_id)
    WHERE kind = 'purchase' AND NOT is_completed
    GROUP BY contract_id, beer_id, i.quantity
), positions AS (
    SELECT beer_id, brewery_id, qty_sold,
           (SELECT coalesce(sum(quantity), 0) FROM warehouse_stock s WHERE s.beer_id = b.beer_id) AS total_stock,
           (SELECT coalesce(sum(due), 0) FROM awaited a WHERE a.beer_id = b.beer_id) AS on_order_qty
    FROM beer b JOIN sold USING (beer_id)
)
SELECT *, (((qty_sold * 90 - (total_stock + on_order_qty) * 273) * 1000)::BIGINT + 272999) // 273000 AS suggested_qty
FROM positions
WHERE qty_sold > 0 AND suggested_qty > 0
