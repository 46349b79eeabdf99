WITH RECURSIVE requests AS MATERIALIZED (
    SELECT seq, r.contract_id, r.amount_usd, total_amount_usd, is_paid, i.item_no IS NOT NULL AS is_found,
           (r.amount_usd > 0 AND r.exchange_rate > 0 AND employee_id IN (SELECT employee_id FROM employee)
            AND purchase_type IN ('initiative', 'order', 'stock_balance')) IS TRUE AS is_valid,
           if(is_found, row_number() OVER (PARTITION BY r.contract_id, is_found ORDER BY seq), NULL) AS step
    FROM (SELECT DISTINCT * FROM request_log WHERE kind = 'payment') r
    LEFT JOIN contract c ON c.contract_id = r.contract_id AND c.kind = 'purchase'
    LEFT JOIN plan_item i ON i.contract_id = c.contract_id AND i.item_no = r.item_no AND i.kind = 'instalment'
), walk (contract_id, step, reason, paid, is_settled) AS (
    SELECT contract_id, 0::BIGINT, NULL::VARCHAR, coalesce(sum(amount) FILTER (kind = 'outgoing'), 0), is_paid
    FROM requests LEFT JOIN payment USING (contract_id)
    WHERE step = 1
    GROUP BY contract_id, is_paid
    UNION ALL
    SELECT r.contract_id, r.step,
           CASE WHEN is_settled THEN 'already_paid' WHEN NOT is_valid THEN 'invalid_value' END AS verdict,
           if(verdict IS NULL, paid + amount_usd, paid),
           is_settled OR (verdict IS NULL AND paid + amount_usd >= total_amount_usd) IS TRUE
    FROM walk w JOIN requests r ON r.contract_id = w.contract_id AND r.step = w.step + 1
)
SELECT seq, contract_id, if(is_found, w.reason, 'instalment_not_found') AS reason,
       if(w.reason IS NULL, paid, NULL) AS paid_usd, is_found AND w.reason IS NULL AND is_settled AS settles
FROM requests LEFT JOIN walk w USING (contract_id, step)
