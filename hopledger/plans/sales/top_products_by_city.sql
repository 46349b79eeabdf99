SELECT city, row_number() OVER (PARTITION BY city ORDER BY sum(quantity * actual_price) DESC, beer_id)::INT
       AS sales_rank,
       beer_id, round(sum(quantity * actual_price), 2) AS sales_rub, sum(quantity) AS qty_sold,
       count(DISTINCT partner_id) AS venue_count
FROM (SELECT DISTINCT * FROM transfer_line)
JOIN contract c USING (contract_id)
JOIN partner p USING (partner_id)
WHERE transfer_date >= DATE '2026-01-01' AND c.kind = 'delivery' AND p.kind = 'venue' AND city IS NOT NULL
GROUP BY city, beer_id
QUALIFY sales_rank <= 5
