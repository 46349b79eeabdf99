WITH firsts AS (
    SELECT DISTINCT ON (contract_id) seq, contract_id, warehouse_id, employee_id, request_date
    FROM request_log JOIN warehouse USING (warehouse_id)
    WHERE kind = 'ship' AND employee_id IS NOT NULL
    ORDER BY contract_id, seq
)
SELECT (SELECT coalesce(max(document_id), 0) FROM transfer_line) + row_number() OVER (ORDER BY seq, item_no)
       AS document_id,
       contract_id, item_no, warehouse_id, employee_id AS sales_manager_id, request_date AS transfer_date,
       beer_id, i.quantity, price AS actual_price
FROM firsts
JOIN contract c USING (contract_id)
JOIN plan_item i USING (contract_id)
JOIN contract_item USING (contract_id, beer_id)
ANTI JOIN transfer_line USING (contract_id, item_no)
WHERE c.kind = 'delivery' AND i.kind = 'delivery' AND i.quantity > 0
