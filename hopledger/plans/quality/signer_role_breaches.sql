WITH documents (document_kind, document_id, employee_id, document_date, needed) AS (
    SELECT kind, contract_id, manager_id, contract_date, if(kind = 'purchase', 'purchase_manager', 'sales_manager')
    FROM contract WHERE kind IN ('purchase', 'delivery')
    UNION
    SELECT kind, payment_id, accountant_id, payment_date, 'accountant'
    FROM payment WHERE kind IN ('outgoing', 'incoming')
    UNION
    SELECT 'transfer', document_id, sales_manager_id, transfer_date, 'sales_manager' FROM transfer_line
)
SELECT document_kind, document_id, employee_id, document_date,
       CASE WHEN hire_date IS NULL THEN 'unknown_employee' WHEN position_code <> needed THEN 'wrong_role'
            WHEN document_date < hire_date THEN 'not_yet_hired' WHEN document_date > dismiss_date THEN 'dismissed'
       END AS reason
FROM documents LEFT JOIN employee USING (employee_id)
WHERE reason IS NOT NULL
