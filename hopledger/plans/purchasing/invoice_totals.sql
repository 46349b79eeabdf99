-- Rounding to even: a tie just above an even number of cents is cut, and everything else is rounded as usual.
WITH sums AS (
    SELECT invoice_id, contract_id, count(*) AS line_count,
           sum(quantity * price_usd) AS usd, sum(quantity * price_rub) AS rub
    FROM (SELECT DISTINCT * FROM invoice_line)
    GROUP BY ALL
), converted AS (
    SELECT sums.*, if(abs(usd * 100) % 2 = 0.5, trunc(usd, 2), round(usd, 2)) AS total_usd,
           total_usd * exchange_rate AS once
    FROM sums LEFT JOIN (SELECT * FROM contract WHERE kind = 'purchase') USING (contract_id)
)
SELECT invoice_id, contract_id, line_count, total_usd,
       if(abs(once * 100) % 2 = 0.5, trunc(once, 2), round(once, 2)) AS total_rub,
       if(abs(rub * 100) % 2 = 0.5, trunc(rub, 2), round(rub, 2)) AS lines_rub,
       total_rub - lines_rub AS difference_rub
FROM converted
