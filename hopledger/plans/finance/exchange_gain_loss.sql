SELECT partner_id AS brewery_id, date_trunc('month', payment_date)::DATE AS month_start, count(*) AS payment_count,
       sum(amount) AS paid_usd, round(sum(amount * c.exchange_rate), 2) AS contracted_rub,
       round(sum(amount * p.exchange_rate), 2) AS paid_rub, contracted_rub - paid_rub AS gain_rub
FROM payment p JOIN contract c USING (contract_id)
WHERE p.kind = 'outgoing' AND c.kind = 'purchase' AND p.exchange_rate > 0 AND c.exchange_rate > 0
GROUP BY brewery_id, month_start
