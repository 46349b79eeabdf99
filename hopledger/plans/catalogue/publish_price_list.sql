SELECT row_number() OVER (ORDER BY beer_name, beer_id) AS line_no, beer_id, beer_name, partner_name AS brewery_name,
       total_stock, coalesce(nullif(wholesale_price_rub, 0), 300.00) AS price_rub,
       nullif(wholesale_price_rub, 0) IS NULL AS default_price
FROM beer
JOIN (SELECT beer_id, sum(quantity) AS total_stock FROM warehouse_stock GROUP BY beer_id) USING (beer_id)
LEFT JOIN partner ON partner_id = brewery_id
WHERE total_stock > 0
