WITH shipped AS (
    SELECT contract_id, item_no, beer_id, transfer_date,
           sum(quantity) OVER (PARTITION BY contract_id, item_no, beer_id ORDER BY transfer_date) AS so_far
    FROM (SELECT DISTINCT * FROM transfer_line)
    WHERE quantity > 0 AND transfer_date <= DATE '2026-09-30'
), items AS (
    SELECT manager_id, due_date, min(transfer_date) FILTER (so_far >= quantity) - due_date AS delay
    FROM plan_item i
    JOIN contract c USING (contract_id)
    LEFT JOIN shipped USING (contract_id, item_no, beer_id)
    WHERE i.kind = 'delivery' AND c.kind = 'delivery'
      AND quantity > 0 AND beer_id IS NOT NULL AND due_date <= DATE '2026-09-30'
    GROUP BY contract_id, item_no, manager_id, due_date
)
SELECT manager_id, date_trunc('month', due_date)::DATE AS month_start, count(*) AS due_items,
       count(*) FILTER (delay <= 0) AS on_time_items, count(*) FILTER (delay > 0) AS late_items,
       count(*) FILTER (delay IS NULL) AS open_items, sum(greatest(delay, 0))::BIGINT AS total_days_late
FROM items
GROUP BY ALL
