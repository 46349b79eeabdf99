SELECT document_id, beer_id, t.contract_id, item_no, transfer_date, min(payment_date) AS first_payment_date,
       round(quantity * actual_price, 2)::DECIMAL(38, 2) AS value_rub
FROM transfer_line t
LEFT JOIN payment p ON p.contract_id = t.contract_id AND kind = 'incoming' AND list_contains(item_nos, item_no)
GROUP BY ALL
HAVING count(*) FILTER (payment_date <= transfer_date) = 0
