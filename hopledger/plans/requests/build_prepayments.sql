WITH firsts AS (
    SELECT DISTINCT ON (contract_id) seq, contract_id, employee_id, request_date
    FROM request_log
    WHERE kind = 'prepay' AND employee_id IS NOT NULL
    ORDER BY contract_id, seq
), amounts AS (
    SELECT contract_id, round(sum(quantity * price), 2) AS amount_rub FROM contract_item GROUP BY contract_id
)
SELECT (SELECT coalesce(max(payment_id), 0) FROM payment) + dense_rank() OVER (ORDER BY seq) AS payment_id,
       item_no, contract_id, employee_id AS accountant_id, request_date AS payment_date, amount_rub
FROM firsts JOIN contract c USING (contract_id) JOIN amounts USING (contract_id) JOIN plan_item i USING (contract_id)
WHERE c.kind = 'delivery' AND NOT is_paid AND i.kind = 'delivery'
  AND contract_id NOT IN (SELECT contract_id FROM payment WHERE kind = 'incoming')
