WITH contracts AS (
    SELECT contract_id, total_amount_usd > 0 AND exchange_rate > 0 AS is_valid,
           partner_id IN (SELECT partner_id FROM partner WHERE kind = 'brewery')
           AND manager_id IN (SELECT employee_id FROM employee) AS has_parents
    FROM contract
    WHERE kind = 'purchase'
), good_contracts AS (
    SELECT contract_id FROM contracts WHERE is_valid AND has_parents
), instalments AS (
    SELECT contract_id, item_no, amount_usd > 0 AND due_date IS NOT NULL AS is_valid,
           contract_id IN (FROM good_contracts) AS has_parents
    FROM plan_item
    WHERE kind = 'instalment'
), judged (table_name, is_valid, has_parents) AS (
    SELECT 'contract', is_valid, has_parents FROM contracts
    UNION ALL
    SELECT 'contract_item', quantity > 0 AND price > 0,
           contract_id IN (FROM good_contracts) AND beer_id IN (SELECT beer_id FROM beer)
    FROM contract_item
    WHERE contract_id NOT IN (SELECT contract_id FROM contract WHERE kind = 'delivery')
    UNION ALL
    SELECT 'plan_item', is_valid, has_parents FROM instalments
    UNION ALL
    SELECT 'payment', amount > 0 AND exchange_rate > 0 AND purchase_type IN ('initiative', 'order', 'stock_balance'),
           accountant_id IN (SELECT employee_id FROM employee) AND EXISTS (
               SELECT * FROM instalments i
               WHERE i.contract_id = p.contract_id AND p.item_nos = [i.item_no] AND is_valid AND has_parents
           )
    FROM payment p
    WHERE kind = 'outgoing'
    UNION ALL
    SELECT 'invoice_line', quantity > 0 AND price_usd >= 0 AND price_rub >= 0,
           contract_id IN (FROM good_contracts) AND beer_id IN (SELECT beer_id FROM beer)
           AND warehouse_id IN (SELECT warehouse_id FROM warehouse)
    FROM (SELECT DISTINCT * FROM invoice_line)
)
SELECT table_name, if(is_valid, if(has_parents, 'loaded', 'orphan'), 'invalid') AS outcome, count(*) AS row_count
FROM judged
GROUP BY ALL
