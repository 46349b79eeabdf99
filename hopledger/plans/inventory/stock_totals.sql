SELECT beer_id, sum(quantity) AS total_stock, count(*) FILTER (quantity > 0) AS warehouse_count,
       max(quantity) AS largest_qty
FROM warehouse_stock
GROUP BY beer_id
