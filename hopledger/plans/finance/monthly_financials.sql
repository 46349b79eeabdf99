WITH entries AS (
    SELECT payment_date AS dated, amount AS cash_in FROM payment WHERE kind = 'incoming'
    UNION ALL BY NAME
    SELECT payment_date AS dated, amount * exchange_rate AS cash_out, exchange_rate IS NULL AS unrated
    FROM payment WHERE kind = 'outgoing'
    UNION ALL BY NAME
    SELECT invoice_date AS dated, quantity * price_rub AS received FROM (SELECT DISTINCT * FROM invoice_line)
    UNION ALL BY NAME
    SELECT transfer_date AS dated, quantity * actual_price AS sold FROM (SELECT DISTINCT * FROM transfer_line)
), months AS (
    SELECT date_trunc('month', dated)::DATE AS month_start, coalesce(sum(cash_in), 0) AS cash_in_rub,
           round(coalesce(sum(cash_out), 0), 2) AS cash_out_rub, round(coalesce(sum(received), 0), 2) AS received_rub,
           round(coalesce(sum(sold), 0), 2) AS sales_rub, count(*) FILTER (unrated) AS unrated_payments
    FROM entries
    GROUP BY ALL
)
SELECT month_start, cash_in_rub, cash_out_rub, cash_in_rub - cash_out_rub AS net_cash_rub,
       sum(cash_in_rub - cash_out_rub) OVER (ORDER BY month_start) AS cumulative_cash_rub,
       received_rub, sales_rub, unrated_payments
FROM months
