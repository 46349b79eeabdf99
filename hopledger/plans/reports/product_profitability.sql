-- Quantities (q, r) are in thousandths and amounts (s, v) in hundred-thousandths, so a unit costs v / r / 100.
-- Each ratio is cut to three places in whole numbers, and then rounded to two.
WITH sold AS (
    SELECT beer_id, sum(quantity) AS qty, sum(quantity * actual_price) AS sales,
           (sum(actual_price) * 1000)::HUGEINT // count(*) AS mean_price
    FROM (SELECT DISTINCT * FROM transfer_line)
    GROUP BY beer_id
), bought AS (
    SELECT beer_id, sum(quantity) AS received, sum(quantity * price_rub) AS spent
    FROM (SELECT DISTINCT * FROM invoice_line)
    GROUP BY beer_id
    HAVING sum(quantity) <> 0
), scaled AS (
    SELECT beer_name, beer_id, coalesce(qty, 0) AS qty, coalesce(sales, 0) AS sales,
           coalesce(mean_price, 0) AS mean_price,
           coalesce(qty * 1000, 0)::HUGEINT AS q, coalesce(sales * 100000, 0)::HUGEINT AS s,
           coalesce(received * 1000, 1)::HUGEINT AS r, coalesce(spent * 100000, 0)::HUGEINT AS v
    FROM beer LEFT JOIN sold USING (beer_id) LEFT JOIN bought USING (beer_id)
)
SELECT beer_name, beer_id, qty AS qty_sold,
       round((v * 10 // r) * 0.001, 2) AS unit_cost_rub,
       round((q * v // (r * 100)) * 0.001, 2) AS total_cost_rub,
       round(sales, 2) AS sales_rub,
       round(((s * r - v * 1000) // (r * 100)) * 0.001, 2) AS gross_profit_rub,
       round(mean_price * 0.001, 2) AS avg_sell_price_rub,
       CASE WHEN q * v <> 0 THEN round(((s * r - q * v) * 100 // v) * 0.001, 2) END AS efficiency_pct,
       CASE WHEN s <> 0 THEN round(((s * r - q * v) * 100000 // (s * r)) * 0.001, 2) END AS margin_pct
FROM scaled
ORDER BY sales DESC, beer_id
