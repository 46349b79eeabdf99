SELECT c.contract_id, total_amount_usd, coalesce(sum(amount), 0) AS paid_usd,
       total_amount_usd - paid_usd AS remaining_usd, count(payment_id) AS payment_count,
       max(payment_date) AS last_payment_date
FROM contract c LEFT JOIN payment p ON p.contract_id = c.contract_id AND p.kind = 'outgoing'
WHERE c.kind = 'purchase'
GROUP BY c.contract_id, total_amount_usd
