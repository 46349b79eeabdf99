WITH known (parent, id) AS (
    SELECT 'partner', partner_id::VARCHAR FROM partner
    UNION ALL SELECT 'beer', beer_id::VARCHAR FROM beer
    UNION ALL SELECT 'warehouse', warehouse_id::VARCHAR FROM warehouse
    UNION ALL SELECT 'contract', contract_id::VARCHAR FROM contract
    UNION ALL SELECT 'employee', employee_id::VARCHAR FROM employee
    UNION ALL SELECT 'plan_item', contract_id || '/' || item_no FROM plan_item
    UNION ALL SELECT 'position', unnest(['director', 'purchase_manager', 'sales_manager', 'accountant'])
), parents (column_name, parent) AS (
    VALUES ('brewery_id', 'partner'), ('partner_id', 'partner'), ('beer_id', 'beer'), ('warehouse_id', 'warehouse'),
           ('contract_id', 'contract'), ('manager_id', 'employee'), ('accountant_id', 'employee'),
           ('sales_manager_id', 'employee'), ('item_no', 'plan_item'), ('item_nos', 'plan_item'),
           ('position_code', 'position')
), pointers (table_name, row_key, ids) AS (
    SELECT 'beer', beer_id::VARCHAR, MAP {'brewery_id': brewery_id} FROM beer
    UNION ALL
    SELECT 'warehouse_stock', warehouse_id || '/' || beer_id, MAP {'warehouse_id': warehouse_id, 'beer_id': beer_id}
    FROM warehouse_stock
    UNION ALL
    SELECT 'contract', contract_id::VARCHAR, MAP {'partner_id': partner_id, 'manager_id': manager_id} FROM contract
    UNION ALL
    SELECT 'contract_item', contract_id || '/' || beer_id, MAP {'contract_id': contract_id, 'beer_id': beer_id}
    FROM contract_item
    UNION ALL
    SELECT 'plan_item', contract_id || '/' || item_no, MAP {'contract_id': contract_id, 'beer_id': beer_id}
    FROM plan_item
    UNION ALL
    SELECT 'payment', payment_id::VARCHAR, MAP {'contract_id': contract_id, 'accountant_id': accountant_id} FROM payment
    UNION ALL
    SELECT 'invoice_line', invoice_id || '/' || beer_id,
           MAP {'beer_id': beer_id, 'contract_id': contract_id, 'warehouse_id': warehouse_id}
    FROM invoice_line
    UNION ALL
    SELECT 'transfer_line', document_id || '/' || beer_id, MAP {
        'beer_id': beer_id, 'contract_id': contract_id, 'warehouse_id': warehouse_id,
        'sales_manager_id': sales_manager_id
    } FROM transfer_line
), uses (table_name, row_key, column_name, id) AS (
    SELECT table_name, row_key, unnest(map_keys(ids)), unnest(map_values(ids))::VARCHAR FROM pointers
    UNION ALL SELECT 'employee', employee_id::VARCHAR, 'position_code', position_code FROM employee
    UNION ALL SELECT 'payment', payment_id::VARCHAR, 'item_nos', contract_id || '/' || unnest(item_nos) FROM payment
    UNION ALL SELECT 'transfer_line', document_id || '/' || beer_id, 'item_no', contract_id || '/' || item_no
    FROM transfer_line
)
SELECT DISTINCT table_name, column_name, row_key
FROM uses JOIN parents USING (column_name) ANTI JOIN known USING (parent, id)
WHERE id IS NOT NULL
