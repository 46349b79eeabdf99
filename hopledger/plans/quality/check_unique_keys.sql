WITH held (table_name, key_name, key_value) AS (
    SELECT 'employee', 'passport_number', passport_number FROM employee
    UNION ALL SELECT 'warehouse', 'code', code FROM warehouse
    UNION ALL SELECT 'invoice_line', 'invoice_id/beer_id', invoice_id || '/' || beer_id FROM invoice_line
    UNION ALL SELECT 'transfer_line', 'document_id/beer_id', document_id || '/' || beer_id FROM transfer_line
    UNION ALL SELECT 'request_log', 'seq', seq::VARCHAR FROM request_log
)
SELECT table_name, key_name, key_value, count(*) AS copies
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
