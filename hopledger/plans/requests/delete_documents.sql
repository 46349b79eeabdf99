WITH named AS (
    SELECT DISTINCT contract_id AS named_id FROM request_log WHERE kind = 'cancel'
), lines AS (
    SELECT 'receipt' AS document_kind, invoice_id AS document_id, beer_id, contract_id, quantity, price_rub
    FROM invoice_line
    UNION
    SELECT 'shipment', document_id, beer_id, contract_id, quantity, actual_price FROM transfer_line
)
SELECT document_kind, document_id, min(named_id) AS contract_id, count(*) AS lines_deleted,
       round(sum(quantity::DECIMAL(20, 3) * price_rub), 2) AS value_rub
FROM lines LEFT JOIN named ON lines.contract_id = named_id
GROUP BY document_kind, document_id
HAVING count(named_id) > 0
UNION ALL
SELECT 'payment', payment_id, contract_id, coalesce(list_unique(item_nos), 0)::BIGINT, amount
FROM payment JOIN named ON contract_id = named_id
WHERE kind = 'incoming'
