WITH staff AS (SELECT employee_id FROM employee WHERE employee_id <= 4),
sites AS (SELECT warehouse_id FROM warehouse WHERE warehouse_id <= 3),
partners AS (SELECT partner_id FROM partner WHERE partner_id <= if(kind = 'brewery', 5, 3)),
beers AS (SELECT beer_id FROM beer WHERE beer_id <= 5),
contracts AS (SELECT contract_id FROM contract WHERE contract_id <= 1),
judged (table_name, is_kept, is_whole) AS (
    SELECT 'employee', employee_id IN (FROM staff), true FROM employee
    UNION ALL SELECT 'warehouse', warehouse_id IN (FROM sites), true FROM warehouse
    UNION ALL SELECT 'partner', partner_id IN (FROM partners), true FROM partner
    UNION ALL SELECT 'beer', beer_id IN (FROM beers), brewery_id IN (FROM partners) FROM beer
    UNION ALL
    SELECT 'warehouse_stock', warehouse_id <= 3, warehouse_id IN (FROM sites) AND beer_id IN (FROM beers)
    FROM warehouse_stock
    UNION ALL
    SELECT 'contract', contract_id <= 1, partner_id IN (FROM partners) AND manager_id IN (FROM staff) FROM contract
    UNION ALL
    SELECT 'contract_item', contract_id <= 1, contract_id IN (FROM contracts) AND beer_id IN (FROM beers)
    FROM contract_item
    UNION ALL
    SELECT 'plan_item', contract_id <= 1, contract_id IN (FROM contracts)
           AND (beer_id IS NULL OR beer_id IN (FROM beers))
    FROM plan_item
    UNION ALL
    SELECT 'payment', payment_id <= if(kind = 'outgoing', 2, 1),
           contract_id IN (FROM contracts) AND accountant_id IN (FROM staff)
    FROM payment
    UNION ALL
    SELECT 'invoice_line', invoice_id <= 1,
           contract_id IN (FROM contracts) AND beer_id IN (FROM beers) AND warehouse_id IN (FROM sites)
    FROM invoice_line
    UNION ALL
    SELECT 'transfer_line', document_id <= 2,
           contract_id IN (FROM contracts) AND beer_id IN (FROM beers) AND warehouse_id IN (FROM sites)
           AND sales_manager_id IN (FROM staff)
    FROM transfer_line
    UNION ALL SELECT unnest([
        'employee', 'warehouse', 'partner', 'beer', 'warehouse_stock', 'contract', 'contract_item', 'plan_item',
        'payment', 'invoice_line', 'transfer_line'
    ]), NULL, NULL
)
SELECT table_name, count(*) FILTER (NOT is_kept) AS deleted_rows, count(*) FILTER (is_kept) AS kept_rows,
       count(*) FILTER (is_kept AND NOT is_whole) AS dangling_rows
FROM judged
GROUP BY table_name
