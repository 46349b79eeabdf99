WITH RECURSIVE lines AS MATERIALIZED (
    SELECT seq, h.contract_id, r.beer_id, r.invoice_id, r.quantity, i.quantity AS ordered,
           (r.quantity > 0 AND price_usd >= 0 AND price_rub >= 0) IS TRUE AS is_valid,
           row_number() OVER (PARTITION BY h.contract_id, r.beer_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT * FROM request_log WHERE kind = 'line') r
    LEFT JOIN (SELECT invoice_id, min(contract_id) AS contract_id FROM invoice_line GROUP BY ALL) h USING (invoice_id)
    LEFT JOIN contract_item i ON i.contract_id = h.contract_id AND i.beer_id = r.beer_id
), stored AS MATERIALIZED (
    SELECT DISTINCT * FROM invoice_line
), walk (contract_id, beer_id, step, reason, received, invoices) AS (
    SELECT contract_id, beer_id, 0::BIGINT, NULL::VARCHAR, coalesce(sum(stored.quantity), 0), []::BIGINT[]
    FROM lines LEFT JOIN stored USING (contract_id, beer_id)
    WHERE step = 1 AND ordered IS NOT NULL
    GROUP BY contract_id, beer_id
    UNION ALL
    SELECT l.contract_id, l.beer_id, l.step,
           CASE WHEN received + l.quantity > ordered THEN 'over_quantity'
                WHEN NOT is_valid THEN 'invalid_value'
                WHEN s.invoice_id IS NOT NULL OR l.invoice_id IN invoices THEN 'duplicate_line' END AS verdict,
           if(verdict IS NULL, received + l.quantity, received),
           if(verdict IS NULL, list_append(invoices, l.invoice_id), invoices)
    FROM walk w
    JOIN lines l ON l.contract_id = w.contract_id AND l.beer_id = w.beer_id AND l.step = w.step + 1
    LEFT JOIN stored s ON s.invoice_id = l.invoice_id AND s.beer_id = l.beer_id
)
SELECT seq, contract_id, beer_id, if(ordered IS NULL, 'not_in_contract', reason) AS reason, received AS received_after
FROM lines LEFT JOIN walk USING (contract_id, beer_id, step)
