SELECT contract_id, partner_id AS venue_id, count(document_id) AS line_count, coalesce(sum(quantity), 0) AS qty_sold,
       coalesce(round(sum(quantity::DECIMAL(20, 3) * actual_price), 2), 0) AS sales_rub,
       min(transfer_date) AS first_date, max(transfer_date) AS last_date
FROM (SELECT DISTINCT * FROM transfer_line)
FULL JOIN (FROM contract WHERE kind = 'delivery') USING (contract_id)
GROUP BY ALL
