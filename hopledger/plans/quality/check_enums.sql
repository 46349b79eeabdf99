SELECT 'partner' AS table_name, 'venue_type' AS column_name, partner_id::VARCHAR AS row_key, venue_type AS bad_value
FROM partner WHERE venue_type NOT IN ('bar', 'pub', 'brasserie', 'club', 'shop')
UNION
SELECT 'payment', 'purchase_type', payment_id::VARCHAR, purchase_type
FROM payment WHERE purchase_type NOT IN ('initiative', 'order', 'stock_balance')
UNION
SELECT 'request_log', 'purchase_type', seq::VARCHAR, purchase_type
FROM request_log WHERE purchase_type NOT IN ('initiative', 'order', 'stock_balance')
