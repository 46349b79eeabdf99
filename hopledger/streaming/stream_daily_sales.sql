SELECT warehouse_id, transfer_date, count(*) FILTER (NOT is_late) AS line_count,
       coalesce(sum(quantity) FILTER (NOT is_late), 0) AS qty_sold,
       round(coalesce(sum(quantity * actual_price) FILTER (NOT is_late), 0), 2) AS sales_rub,
       count(*) FILTER (is_late) AS late_lines
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(recorded_at))::DATE > transfer_date + 30 AS is_late FROM transfer_line)
GROUP BY ALL
