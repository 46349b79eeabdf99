WITH planned AS (
    SELECT contract_id, beer_id, sum(quantity) AS qty FROM plan_item WHERE kind = 'delivery' GROUP BY ALL
), shipped AS (
    SELECT contract_id, beer_id, sum(l.quantity) AS qty, count(*) FILTER (actual_price <> price) AS off_price,
           round(sum(l.quantity::DECIMAL(20, 3) * (actual_price - price)), 2) AS gap
    FROM (SELECT DISTINCT * FROM transfer_line) l LEFT JOIN contract_item USING (contract_id, beer_id)
    GROUP BY ALL
), pairs AS (
    SELECT contract_id, beer_id, quantity AS ordered_qty, coalesce(planned.qty, 0) AS planned_qty,
           coalesce(shipped.qty, 0) AS shipped_qty, coalesce(off_price, 0) AS off_price_lines,
           coalesce(gap, 0) AS price_gap_rub
    FROM contract_item FULL JOIN planned USING (contract_id, beer_id) FULL JOIN shipped USING (contract_id, beer_id)
)
SELECT contract_id, beer_id,
       CASE WHEN ordered_qty IS NULL THEN 'not_in_contract'
            WHEN shipped_qty > ordered_qty THEN 'over_shipped'
            WHEN off_price_lines > 0 THEN 'off_price'
            WHEN planned_qty <> ordered_qty AND contract_id IN (SELECT contract_id FROM planned) THEN 'plan_differs'
       END AS finding,
       ordered_qty, planned_qty, shipped_qty, off_price_lines, price_gap_rub
FROM pairs JOIN contract USING (contract_id)
WHERE kind = 'delivery' AND beer_id IS NOT NULL AND finding IS NOT NULL
