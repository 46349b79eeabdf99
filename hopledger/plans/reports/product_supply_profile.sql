SELECT beer_name, beer_id,
       (SELECT coalesce(sum(quantity), 0) FROM warehouse_stock s WHERE s.beer_id = b.beer_id) AS total_stock,
       (SELECT count(DISTINCT partner_id) FROM contract_item i JOIN contract USING (contract_id)
        WHERE kind = 'delivery' AND i.beer_id = b.beer_id) AS venue_count,
       last_receipt_date, first_receipt_date, received.last_price_usd
FROM beer b
LEFT JOIN (
    SELECT beer_id, max(invoice_date) AS last_receipt_date, min(invoice_date) AS first_receipt_date,
           last(price_usd ORDER BY invoice_date, invoice_id) AS last_price_usd
    FROM invoice_line
    GROUP BY beer_id
) received USING (beer_id)
ORDER BY beer_name, beer_id
