WITH totals AS (
    SELECT contract_id, total_amount_usd AS stated_usd,
           (SELECT round(coalesce(sum(quantity * price), 0), 2) FROM contract_item i
            WHERE i.contract_id = c.contract_id) AS items_usd,
           (SELECT sum(amount_usd) FROM plan_item i
            WHERE i.contract_id = c.contract_id AND i.kind = 'instalment') AS planned_usd
    FROM contract c
    WHERE c.kind = 'purchase'
)
SELECT *, stated_usd IS DISTINCT FROM items_usd AS items_differ,
       (abs(stated_usd - planned_usd) > 0.01) IS TRUE AS plan_differs
FROM totals
WHERE items_differ OR plan_differs
