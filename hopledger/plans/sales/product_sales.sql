SELECT beer_id, count(*) AS line_count, sum(quantity) AS qty_sold, round(sum(quantity * actual_price), 2) AS sales_rub,
       round(((sum(actual_price) * 1000)::HUGEINT // count(*)) * 0.001, 2) AS avg_sell_price_rub,
       round(((sum(quantity * actual_price) * 1000000)::HUGEINT // nullif(qty_sold * 1000, 0)::HUGEINT) * 0.001, 2)
           AS avg_unit_price_rub
FROM (SELECT DISTINCT * FROM transfer_line)
GROUP BY beer_id
