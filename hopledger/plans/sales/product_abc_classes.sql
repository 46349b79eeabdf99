WITH earners AS (
    SELECT beer_id, round(sum(quantity * actual_price), 2) AS sales_rub
    FROM (SELECT DISTINCT * FROM transfer_line)
    WHERE transfer_date >= DATE '2026-01-01'
    GROUP BY beer_id
    HAVING sales_rub > 0
), ranked AS (
    SELECT beer_id, row_number() OVER best_first AS sales_rank, sales_rub,
           sum(sales_rub) OVER best_first AS cumulative_rub, sum(sales_rub) OVER () AS revenue
    FROM earners
    WINDOW best_first AS (ORDER BY sales_rub DESC, beer_id)
)
SELECT * EXCLUDE (revenue),
       round(((cumulative_rub * 10000000)::HUGEINT // (revenue * 100)::HUGEINT) * 0.001, 2)::DECIMAL(5, 2)
           AS cumulative_pct,
       CASE WHEN cumulative_rub - sales_rub < revenue * 0.80 THEN 'A'
            WHEN cumulative_rub - sales_rub < revenue * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
