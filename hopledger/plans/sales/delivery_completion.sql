WITH shipped AS (
    SELECT contract_id, item_no, beer_id, sum(quantity) AS sent
    FROM (SELECT DISTINCT * FROM transfer_line)
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT contract_id, unnest(item_nos) AS item_no, true AS paid FROM payment WHERE kind = 'incoming'
), counts AS (
    SELECT contract_id, c.is_paid, c.is_completed, count(item_no) AS plan_items,
           count(*) FILTER (beer_id IS NOT NULL AND coalesce(sent, 0) >= quantity) AS shipped_items,
           count(paid) AS paid_items
    FROM contract c
    LEFT JOIN (SELECT * FROM plan_item WHERE kind = 'delivery') USING (contract_id)
    LEFT JOIN shipped USING (contract_id, item_no, beer_id)
    LEFT JOIN listed USING (contract_id, item_no)
    WHERE c.kind = 'delivery'
    GROUP BY ALL
)
SELECT contract_id, plan_items, shipped_items, paid_items,
       plan_items > 0 AND shipped_items = plan_items AS fully_shipped,
       plan_items > 0 AND paid_items = plan_items AS fully_paid,
       fully_shipped AND fully_paid AS completed,
       is_paid <> fully_paid OR is_completed <> completed AS flags_changed
FROM counts
