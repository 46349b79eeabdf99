SELECT contract_id, beer_id, i.quantity AS ordered_qty, coalesce(sum(l.quantity), 0) AS received_qty,
       ordered_qty - received_qty AS remaining_qty, count(invoice_id) AS receipt_count,
       count(DISTINCT warehouse_id) AS warehouse_count,
       CASE WHEN remaining_qty < 0 THEN 'over' WHEN remaining_qty = 0 THEN 'complete'
            WHEN received_qty > 0 THEN 'partial' ELSE 'none' END AS progress
FROM contract_item i
JOIN contract USING (contract_id)
LEFT JOIN (SELECT DISTINCT * FROM invoice_line) l USING (contract_id, beer_id)
WHERE kind = 'purchase'
GROUP BY contract_id, beer_id, i.quantity
