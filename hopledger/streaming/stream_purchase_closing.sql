WITH lines AS (SELECT DISTINCT * FROM invoice_line),
paid AS (FROM payment WHERE kind = 'outgoing'),
days AS (SELECT contract_id, invoice_date AS day FROM lines UNION SELECT contract_id, payment_date FROM paid),
items_by_day AS (
    SELECT d.contract_id, day, i.beer_id, coalesce(sum(l.quantity), 0) >= i.quantity AS is_met
    FROM days d
    JOIN contract_item i USING (contract_id)
    LEFT JOIN lines l ON l.contract_id = i.contract_id AND l.beer_id = i.beer_id AND invoice_date <= day
    GROUP BY d.contract_id, day, i.beer_id, i.quantity
), judged AS (
    SELECT contract_id, day,
           (SELECT bool_and(is_met) FROM items_by_day i WHERE i.contract_id = d.contract_id AND i.day = d.day) AS received,
           (SELECT coalesce(sum(amount), 0) FROM paid WHERE paid.contract_id = d.contract_id AND payment_date <= day)
               >= total_amount_usd AS settled
    FROM days d JOIN contract USING (contract_id)
), dated AS (
    SELECT contract_id, min(day) FILTER (received) AS received_on, min(day) FILTER (settled) AS paid_on,
           min(day) FILTER (received AND settled) AS closed_on
    FROM contract LEFT JOIN judged USING (contract_id) WHERE kind = 'purchase' GROUP BY contract_id
), arrived AS (
    SELECT contract_id, beer_id, sum(quantity) AS got FROM lines GROUP BY ALL
)
SELECT *,
       (SELECT coalesce(sum(greatest(coalesce(got, 0) - quantity, 0)), 0)
        FROM contract_item i LEFT JOIN arrived USING (contract_id, beer_id)
        WHERE i.contract_id = dated.contract_id) AS excess_qty,
       (SELECT coalesce(sum(amount), 0) FROM paid WHERE paid.contract_id = dated.contract_id AND payment_date > paid_on)
           AS paid_after_usd
FROM dated
