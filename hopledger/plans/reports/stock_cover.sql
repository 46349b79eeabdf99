-- Days of cover are rounded on whole numbers, because DuckDB divides decimals in floating point.
WITH sold AS (
    SELECT beer_id, sum(quantity * actual_price) AS sales, sum(quantity) AS qty
    FROM (SELECT DISTINCT * FROM transfer_line)
    WHERE transfer_date >= DATE '2026-01-01'
    GROUP BY beer_id
), held AS (
    SELECT beer_id, sum(quantity) AS stock FROM warehouse_stock GROUP BY beer_id
), totals AS (
    SELECT beer_name, beer_id, coalesce(sales, 0) AS sales, coalesce(qty, 0) AS qty, coalesce(stock, 0) AS stock,
           (stock * 273000)::HUGEINT AS n, (qty * 1000)::HUGEINT AS d
    FROM beer LEFT JOIN sold USING (beer_id) LEFT JOIN held USING (beer_id)
)
SELECT beer_name, beer_id, round(sales, 2) AS sales_rub, qty AS qty_sold, stock AS total_stock,
       CASE WHEN qty = 0 THEN 'не определено'
            WHEN stock = 0 THEN '0'
            ELSE (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::VARCHAR || ' дн.' END AS forecast
FROM totals
ORDER BY sales DESC, beer_id
