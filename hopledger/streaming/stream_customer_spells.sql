WITH lines AS (
    SELECT partner_id AS venue_id, transfer_date, quantity * actual_price AS sales,
           transfer_date - lag(transfer_date) OVER (PARTITION BY partner_id ORDER BY transfer_date) AS silence
    FROM (SELECT DISTINCT * FROM transfer_line) JOIN contract USING (contract_id)
    WHERE kind = 'delivery'
)
SELECT venue_id, min(transfer_date) AS first_date, max(transfer_date) AS last_date, count(*) AS line_count,
       round(sum(sales), 2) AS sales_rub
FROM (SELECT *, count(*) FILTER (silence > 90) OVER (PARTITION BY venue_id ORDER BY transfer_date) AS spell FROM lines)
GROUP BY venue_id, spell
