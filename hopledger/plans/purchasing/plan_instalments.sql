SELECT contract_id, item_no, contract_date + 30 * item_no AS due_date,
       if(abs(half * 100) % 2 = 0.5, trunc(half, 2), round(half, 2))::DECIMAL(14, 2) AS amount_usd
FROM (SELECT *, total_amount_usd * 0.5 AS half, unnest([1, 2]) AS item_no FROM contract)
WHERE kind = 'purchase' AND total_amount_usd > 0 AND contract_id NOT IN (SELECT contract_id FROM plan_item)
