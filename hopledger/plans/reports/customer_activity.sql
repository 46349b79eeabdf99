WITH lines AS (
    SELECT partner_id, partner_name, quantity, quantity * actual_price AS sales,
           transfer_date - lag(transfer_date) OVER (PARTITION BY partner_id ORDER BY transfer_date) AS silence
    FROM (SELECT DISTINCT * FROM transfer_line)
    JOIN contract c USING (contract_id)
    JOIN partner p USING (partner_id)
    WHERE transfer_date >= DATE '2026-01-01' AND c.kind = 'delivery' AND p.kind = 'venue'
)
SELECT partner_id AS venue_id, partner_name AS venue_name, round(sum(sales), 2) AS sales_rub,
       sum(quantity) AS qty_sold, if(bool_or(silence > 90), 'Да', 'Нет') AS had_long_gap
FROM lines
GROUP BY partner_id, partner_name
ORDER BY sum(sales) DESC, venue_id
