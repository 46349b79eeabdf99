WITH all_rows (table_name, whole_row) AS (
    SELECT 'employee', to_json(t) FROM employee t
    UNION ALL SELECT 'warehouse', to_json(t) FROM warehouse t
    UNION ALL SELECT 'partner', to_json(t) FROM partner t
    UNION ALL SELECT 'beer', to_json(t) FROM beer t
    UNION ALL SELECT 'warehouse_stock', to_json(t) FROM warehouse_stock t
    UNION ALL SELECT 'contract', to_json(t) FROM contract t
    UNION ALL SELECT 'contract_item', to_json(t) FROM contract_item t
    UNION ALL SELECT 'plan_item', to_json(t) FROM plan_item t
    UNION ALL SELECT 'payment', to_json(t) FROM payment t
    UNION ALL SELECT 'invoice_line', to_json(t) FROM invoice_line t
    UNION ALL SELECT 'transfer_line', to_json(t) FROM transfer_line t
    UNION ALL SELECT 'request_log', to_json(t) FROM request_log t
    UNION ALL SELECT unnest([
        'employee', 'warehouse', 'partner', 'beer', 'warehouse_stock', 'contract', 'contract_item', 'plan_item',
        'payment', 'invoice_line', 'transfer_line', 'request_log'
    ]), NULL
)
SELECT table_name, count(whole_row) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       row_count - distinct_rows AS repeated_rows
FROM all_rows
GROUP BY table_name
