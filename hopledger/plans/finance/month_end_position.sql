WITH entries AS (
    SELECT invoice_date AS day, true AS buying, contract_id, quantity::DECIMAL(20, 3) * price_usd AS due,
           beer_id, quantity AS received, quantity::DECIMAL(20, 3) * price_rub AS cost, 0 AS shipped
    FROM (SELECT DISTINCT * FROM invoice_line)
    UNION ALL
    SELECT transfer_date, false, contract_id, quantity::DECIMAL(20, 3) * actual_price, beer_id, 0, 0, quantity
    FROM (SELECT DISTINCT * FROM transfer_line)
    UNION ALL
    SELECT payment_date, kind = 'outgoing', contract_id, -amount, NULL, 0, 0, 0
    FROM payment WHERE kind IN ('outgoing', 'incoming')
), months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(day)), DATE '2026-09-01', INTERVAL 1 MONTH)))
           AS month_end
    FROM entries
), balances AS (
    SELECT month_end, buying, contract_id, sum(due) AS due FROM months JOIN entries ON day <= month_end GROUP BY ALL
), beers AS (
    SELECT month_end, beer_id, greatest(sum(received) - sum(shipped), 0)
           * round(((sum(cost) * 1000000)::HUGEINT // (sum(received) * 1000)::HUGEINT) * 0.001, 2) AS value
    FROM months JOIN entries ON day <= month_end GROUP BY month_end, beer_id HAVING sum(received) > 0
), closed AS (
    SELECT month_end,
           (SELECT round(coalesce(sum(value), 0), 2) FROM beers WHERE beers.month_end = balances.month_end) AS stock_rub,
           round(coalesce(sum(greatest(due, 0)) FILTER (NOT buying), 0), 2) AS receivable_rub,
           round(coalesce(sum(greatest(-due, 0)) FILTER (NOT buying), 0), 2) AS prepaid_rub,
           round(coalesce(sum(greatest(due, 0)) FILTER (buying), 0), 2) AS payable_usd,
           round(coalesce(sum(greatest(-due, 0)) FILTER (buying), 0), 2) AS advanced_usd,
           (SELECT arg_max(r.exchange_rate, (request_date, seq)) FROM request_log r
            WHERE kind = 'rate' AND r.exchange_rate > 0 AND request_date <= month_end) AS exchange_rate
    FROM balances GROUP BY month_end
)
SELECT *, round((payable_usd - advanced_usd) * exchange_rate, 2) AS net_payable_rub FROM closed
