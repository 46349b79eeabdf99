SELECT date_trunc('month', transfer_date)::DATE AS month_start, count(*) AS line_count,
       count(DISTINCT document_id) AS document_count, min(transfer_date) AS first_date, max(transfer_date) AS last_date,
       sum(quantity) AS qty_sold, round(sum(quantity * actual_price), 2) AS sales_rub
FROM (SELECT DISTINCT * FROM transfer_line)
GROUP BY ALL
