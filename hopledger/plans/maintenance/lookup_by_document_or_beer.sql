WITH lines AS (
    SELECT DISTINCT document_id, beer_id, warehouse_id, transfer_date, quantity, actual_price FROM transfer_line
), largest AS (
    FROM lines ORDER BY quantity::DECIMAL(20, 3) * actual_price DESC, document_id, beer_id LIMIT 10
)
SELECT 'document' AS lookup, * FROM lines WHERE document_id IN (SELECT document_id FROM largest)
UNION ALL
SELECT 'beer', * FROM lines WHERE beer_id IN (SELECT beer_id FROM largest)
UNION ALL
SELECT 'stock', NULL, beer_id, warehouse_id, NULL, quantity, NULL
FROM warehouse_stock WHERE beer_id IN (SELECT beer_id FROM largest)
