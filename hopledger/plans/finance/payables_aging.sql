WITH paid AS (
    SELECT contract_id, item_nos[1] AS item_no, sum(amount) AS paid_usd
    FROM payment
    WHERE kind = 'outgoing' AND payment_date <= DATE '2026-09-30'
    GROUP BY ALL
), owed AS (
    SELECT partner_id, exchange_rate, DATE '2026-09-30' - due_date AS age, amount_usd - coalesce(paid_usd, 0) AS usd
    FROM plan_item i JOIN contract c USING (contract_id) LEFT JOIN paid USING (contract_id, item_no)
    WHERE i.kind = 'instalment' AND c.kind = 'purchase' AND due_date IS NOT NULL
)
SELECT partner_id AS brewery_id,
       CASE WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age > 0 THEN '1-30' ELSE 'not_due' END AS age_band,
       count(*) AS instalment_count, sum(usd) AS open_usd, round(sum(usd * coalesce(exchange_rate, 0)), 2) AS open_rub
FROM owed
WHERE usd > 0
GROUP BY ALL
