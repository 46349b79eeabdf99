WITH lines AS (
    SELECT year(transfer_date)::INT AS sale_year, coalesce(country, 'unknown') AS country,
           coalesce(style, 'unknown') AS style, quantity, actual_price, c.partner_id AS venue_id
    FROM (SELECT DISTINCT * FROM transfer_line) t
    LEFT JOIN beer b USING (beer_id)
    LEFT JOIN partner p ON p.partner_id = b.brewery_id
    LEFT JOIN contract c ON c.contract_id = t.contract_id AND c.kind = 'delivery'
)
SELECT (3 - grouping(sale_year) - grouping(country) - grouping(style))::INT AS rollup_depth, sale_year, country, style,
       count(*) AS line_count, sum(quantity) AS qty_sold, round(sum(quantity * actual_price), 2) AS sales_rub,
       count(DISTINCT venue_id) AS venue_count
FROM lines
GROUP BY ROLLUP (sale_year, country, style)
HAVING count(*) > 0
