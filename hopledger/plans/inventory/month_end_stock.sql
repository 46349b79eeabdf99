WITH lines AS (
    SELECT beer_id, invoice_date AS dated, quantity AS came FROM (SELECT DISTINCT * FROM invoice_line)
    UNION ALL BY NAME
    SELECT beer_id, transfer_date AS dated, quantity AS went FROM (SELECT DISTINCT * FROM transfer_line)
), movements AS (
    SELECT *, date_trunc('month', dated)::DATE AS month_start FROM lines WHERE dated <= DATE '2026-09-30'
), calendar AS (
    SELECT beer_id, unnest(generate_series(min(month_start), DATE '2026-09-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM movements
    GROUP BY beer_id
), months AS (
    SELECT beer_id, month_start, coalesce(sum(came), 0) AS received_qty, coalesce(sum(went), 0) AS shipped_qty
    FROM calendar LEFT JOIN movements USING (beer_id, month_start)
    GROUP BY ALL
)
SELECT *, sum(received_qty - shipped_qty) OVER (PARTITION BY beer_id ORDER BY month_start) AS closing_qty FROM months
