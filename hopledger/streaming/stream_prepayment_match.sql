SELECT DISTINCT document_id, beer_id, payment_id, contract_id, item_no,
       (transfer_date - payment_date)::INT AS days_ahead
FROM transfer_line JOIN payment USING (contract_id)
WHERE kind = 'incoming' AND list_contains(item_nos, item_no) AND payment_date BETWEEN transfer_date - 180
  AND transfer_date
