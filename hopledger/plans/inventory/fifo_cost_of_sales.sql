WITH received AS (
    SELECT beer_id, price_rub, sum(quantity) OVER (PARTITION BY beer_id ORDER BY invoice_date, invoice_id) AS high,
           high - quantity AS low
    FROM (SELECT DISTINCT * FROM invoice_line WHERE quantity > 0)
), shipped AS (
    SELECT document_id, beer_id, quantity,
           sum(quantity) OVER (PARTITION BY beer_id ORDER BY transfer_date, document_id) AS high, high - quantity AS low
    FROM (SELECT DISTINCT * FROM transfer_line WHERE quantity > 0)
), matches AS (
    SELECT document_id, s.beer_id, quantity, price_rub,
           if(r.high IS NULL, 0, least(s.high, r.high) - greatest(s.low, r.low)) AS drawn
    FROM shipped s LEFT JOIN received r ON r.beer_id = s.beer_id AND r.low < s.high AND s.low < r.high
)
SELECT document_id, beer_id, sum(drawn) AS matched_qty, quantity - sum(drawn) AS unmatched_qty,
       count(price_rub) AS receipt_count, round(coalesce(sum(drawn * price_rub), 0), 2) AS cost_rub
FROM matches
GROUP BY document_id, beer_id, quantity
