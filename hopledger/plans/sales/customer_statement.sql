WITH entries AS (
    SELECT contract_id, payment_date AS entry_date, amount AS paid FROM payment WHERE kind = 'incoming'
    UNION ALL BY NAME
    SELECT contract_id, transfer_date AS entry_date, quantity * actual_price AS shipped
    FROM (SELECT DISTINCT * FROM transfer_line)
), days AS (
    SELECT partner_id AS venue_id, entry_date, coalesce(sum(paid), 0) AS paid_rub,
           round(coalesce(sum(shipped), 0), 2) AS shipped_rub
    FROM entries JOIN contract USING (contract_id)
    WHERE kind = 'delivery'
    GROUP BY ALL
)
SELECT *, sum(paid_rub - shipped_rub) OVER (PARTITION BY venue_id ORDER BY entry_date) AS balance_rub FROM days
