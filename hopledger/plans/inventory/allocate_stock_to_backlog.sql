WITH backlog AS (
    SELECT contract_id, item_no, beer_id, due_date, i.quantity - coalesce(sum(l.quantity), 0) AS open_qty
    FROM plan_item i LEFT JOIN (SELECT DISTINCT * FROM transfer_line) l USING (contract_id, item_no, beer_id)
    WHERE kind = 'delivery' AND beer_id IS NOT NULL
    GROUP BY contract_id, item_no, beer_id, due_date, i.quantity
    HAVING open_qty > 0
), queued AS (
    SELECT backlog.*, greatest(held, 0) AS stock,
           sum(open_qty) OVER (PARTITION BY beer_id ORDER BY due_date NULLS LAST, contract_id, item_no) AS asked
    FROM backlog LEFT JOIN (SELECT beer_id, sum(quantity) AS held FROM warehouse_stock GROUP BY beer_id) USING (beer_id)
)
SELECT * EXCLUDE (stock, asked), least(asked, stock) - least(asked - open_qty, stock) AS allocated_qty,
       open_qty - allocated_qty AS short_qty
FROM queued
