WITH counts (table_name, row_count) AS (
    SELECT 'employee', count(*) FROM employee
    UNION ALL SELECT 'warehouse', count(*) FROM warehouse
    UNION ALL SELECT 'partner', count(*) FROM partner
    UNION ALL SELECT 'beer', count(*) FROM beer
    UNION ALL SELECT 'warehouse_stock', count(*) FROM warehouse_stock
    UNION ALL SELECT 'contract', count(*) FROM contract
    UNION ALL SELECT 'contract_item', count(*) FROM contract_item
    UNION ALL SELECT 'plan_item', count(*) FROM plan_item
    UNION ALL SELECT 'payment', count(*) FROM payment
    UNION ALL SELECT 'invoice_line', count(*) FROM (SELECT DISTINCT * FROM invoice_line)
    UNION ALL SELECT 'transfer_line', count(*) FROM (SELECT DISTINCT * FROM transfer_line)
    UNION ALL SELECT 'request_log', count(DISTINCT seq) FROM request_log
)
SELECT * FROM counts WHERE row_count > 0
