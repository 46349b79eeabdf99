WITH blockers AS (
    SELECT contract_id FROM payment
    UNION ALL SELECT contract_id FROM (SELECT DISTINCT * FROM invoice_line)
    UNION ALL SELECT contract_id FROM (SELECT DISTINCT * FROM transfer_line)
), judged AS (
    SELECT r.contract_id, count(b.contract_id) AS blocking_rows,
           CASE WHEN count(c.contract_id) = 0 THEN 'not_found' WHEN blocking_rows > 0 THEN 'blocked' ELSE 'deleted' END
               AS outcome
    FROM (SELECT DISTINCT contract_id FROM request_log WHERE kind = 'cancel' AND contract_id IS NOT NULL) r
    LEFT JOIN contract c ON c.contract_id = r.contract_id
    LEFT JOIN blockers b ON b.contract_id = r.contract_id
    GROUP BY r.contract_id
)
SELECT contract_id, outcome, blocking_rows,
       (SELECT count(*) FROM contract_item i WHERE i.contract_id = j.contract_id AND outcome = 'deleted')
           AS items_deleted,
       (SELECT count(*) FROM plan_item i WHERE i.contract_id = j.contract_id AND outcome = 'deleted')
           AS plan_items_deleted
FROM judged j
