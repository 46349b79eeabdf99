SELECT contract_id, kind, partner_id, manager_id, contract_date
FROM contract
WHERE contract_id IN (SELECT contract_id FROM contract_item EXCEPT SELECT contract_id FROM plan_item)
