WITH items AS (
    SELECT contract_id, coalesce(sum(l.quantity), 0) < i.quantity AS is_open
    FROM contract_item i LEFT JOIN (SELECT DISTINCT * FROM invoice_line) l USING (contract_id, beer_id)
    GROUP BY contract_id, beer_id, i.quantity
), totals AS (
    SELECT c.*,
           (SELECT count(*) FROM items i WHERE i.contract_id = c.contract_id) AS all_items,
           (SELECT count(*) FROM items i WHERE i.contract_id = c.contract_id AND is_open) AS open_items,
           (SELECT coalesce(sum(amount), 0) FROM payment p
            WHERE p.contract_id = c.contract_id AND p.kind = 'outgoing') AS paid_usd
    FROM contract c
    WHERE c.kind = 'purchase'
)
SELECT contract_id, open_items, paid_usd, all_items > 0 AND open_items = 0 AS fully_received,
       coalesce(paid_usd >= total_amount_usd, false) AS fully_paid, fully_received AND fully_paid AS completed,
       is_paid <> fully_paid OR is_completed <> completed AS flags_changed
FROM totals
