SELECT beer_id, transfer_date, count(*) AS line_count, sum(quantity) AS qty_sold,
       sum(quantity * actual_price) AS sales_rub,
       CASE count(*) FILTER (recorded_at < TIMESTAMPTZ '2026-09-01 00:00:00+00')
           WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM (SELECT DISTINCT * FROM transfer_line)
GROUP BY beer_id, transfer_date
