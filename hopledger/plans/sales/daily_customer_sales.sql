SELECT partner_id AS venue_id, transfer_date AS sale_date, round(sum(quantity * actual_price), 2) AS sales_rub,
       sum(quantity) AS qty_sold,
       (transfer_date - lag(transfer_date) OVER (PARTITION BY partner_id ORDER BY transfer_date))::INT AS gap_days
FROM (SELECT DISTINCT * FROM transfer_line) JOIN contract USING (contract_id)
WHERE kind = 'delivery' AND transfer_date >= DATE '2026-01-01'
GROUP BY partner_id, transfer_date
