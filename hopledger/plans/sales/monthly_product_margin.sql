-- Quantities (q, r) are in thousandths and amounts (s, v) in hundred-thousandths.
-- Each ratio is cut to three places in whole numbers, and then rounded to two.
WITH sold AS (
    SELECT beer_id, date_trunc('month', transfer_date)::DATE AS month_start,
           sum(quantity) AS qty_sold, sum(quantity * actual_price) AS sales
    FROM (SELECT DISTINCT * FROM transfer_line)
    GROUP BY ALL
), bought AS (
    SELECT beer_id, sum(quantity) AS received, sum(quantity * price_rub) AS spent
    FROM (SELECT DISTINCT * FROM invoice_line)
    GROUP BY beer_id
    HAVING sum(quantity) <> 0
), scaled AS (
    SELECT *, (qty_sold * 1000)::HUGEINT AS q, (sales * 100000)::HUGEINT AS s,
           coalesce(received * 1000, 1)::HUGEINT AS r, coalesce(spent * 100000, 0)::HUGEINT AS v
    FROM sold LEFT JOIN bought USING (beer_id)
)
SELECT beer_id, month_start, qty_sold, round(sales, 2) AS sales_rub,
       round((q * v // (r * 100)) * 0.001, 2) AS total_cost_rub,
       round(((s * r - q * v) // (r * 100)) * 0.001, 2) AS gross_profit_rub,
       round(((s * r - q * v) * 100000 // nullif(q * v, 0)) * 0.001, 2) AS efficiency_pct,
       round(((s * r - q * v) * 100000 // nullif(s * r, 0)) * 0.001, 2) AS margin_pct
FROM scaled
