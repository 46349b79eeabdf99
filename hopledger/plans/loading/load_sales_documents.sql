WITH contracts AS (
    SELECT contract_id, coalesce(end_date >= contract_date, true) AS is_valid,
           partner_id IN (SELECT partner_id FROM partner WHERE kind = 'venue')
           AND manager_id IN (SELECT employee_id FROM employee) AS has_parents
    FROM contract
    WHERE kind = 'delivery'
), good_contracts AS (
    SELECT contract_id FROM contracts WHERE is_valid AND has_parents
), deliveries AS (
    SELECT contract_id, item_no, quantity > 0 AND beer_id IS NOT NULL AS is_valid,
           contract_id IN (FROM good_contracts) AND beer_id IN (SELECT beer_id FROM beer) AS has_parents
    FROM plan_item
    WHERE kind = 'delivery'
), good_plans AS (
    SELECT contract_id, list(item_no) AS planned FROM deliveries WHERE is_valid AND has_parents GROUP BY contract_id
), judged (table_name, is_valid, has_parents) AS (
    SELECT 'contract', is_valid, has_parents FROM contracts
    UNION ALL
    SELECT 'contract_item', quantity > 0 AND price > 0,
           contract_id IN (FROM good_contracts) AND beer_id IN (SELECT beer_id FROM beer)
    FROM contract_item
    WHERE contract_id IN (SELECT contract_id FROM contracts)
    UNION ALL
    SELECT 'plan_item', is_valid, has_parents FROM deliveries
    UNION ALL
    SELECT 'payment', amount > 0,
           contract_id IN (FROM good_contracts) AND accountant_id IN (SELECT employee_id FROM employee)
           AND len([n FOR n IN coalesce(item_nos, []) IF list_contains(planned, n) IS NOT TRUE]) = 0
    FROM payment LEFT JOIN good_plans USING (contract_id)
    WHERE kind = 'incoming'
    UNION ALL
    SELECT 'transfer_line', quantity > 0 AND actual_price >= 0,
           list_contains(planned, item_no) AND beer_id IN (SELECT beer_id FROM beer)
           AND warehouse_id IN (SELECT warehouse_id FROM warehouse)
           AND sales_manager_id IN (SELECT employee_id FROM employee)
    FROM (SELECT DISTINCT * FROM transfer_line) LEFT JOIN good_plans USING (contract_id)
)
SELECT table_name, if(is_valid, if(has_parents, 'loaded', 'orphan'), 'invalid') AS outcome, count(*) AS row_count
FROM judged
GROUP BY ALL
