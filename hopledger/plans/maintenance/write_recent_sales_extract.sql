SELECT DISTINCT document_id, beer_id, transfer_date, t.contract_id, partner_id AS venue_id, quantity, actual_price
FROM transfer_line t LEFT JOIN contract c ON c.contract_id = t.contract_id AND kind = 'delivery'
WHERE transfer_date >= DATE '2026-01-01'
