WITH cleared AS (
    SELECT DISTINCT contract_id, unnest(item_nos) AS item_no, true AS is_cleared FROM payment WHERE kind = 'outgoing'
), owed AS (
    SELECT partner_name, due_date - DATE '2026-09-30' AS days_ahead,
           CASE WHEN is_cleared IS NULL THEN amount_usd * exchange_rate END AS rub
    FROM plan_item i
    JOIN contract c USING (contract_id)
    JOIN partner p USING (partner_id)
    LEFT JOIN cleared USING (contract_id, item_no)
    WHERE i.kind = 'instalment' AND c.kind = 'purchase' AND p.kind = 'brewery'
)
SELECT partner_name AS supplier_name,
       if(sum(rub) FILTER (days_ahead < 0) > 0, 'Да', 'Нет') AS has_overdue,
       round(coalesce(sum(rub) FILTER (days_ahead < 0), 0), 2) AS overdue_rub,
       round(coalesce(sum(rub) FILTER (days_ahead = 0), 0), 2) AS due_d0_rub,
       round(coalesce(sum(rub) FILTER (days_ahead = 1), 0), 2) AS due_d1_rub,
       round(coalesce(sum(rub) FILTER (days_ahead = 2), 0), 2) AS due_d2_rub
FROM owed
GROUP BY partner_name
ORDER BY partner_name
