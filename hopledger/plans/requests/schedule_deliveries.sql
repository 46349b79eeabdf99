WITH checked AS (
    SELECT seq, r.contract_id, deliveries AS n, interval_days, contract_date, CASE
        WHEN (deliveries > 0) IS NOT TRUE THEN 'bad_count'
        WHEN contract_date IS NULL THEN 'contract_not_found'
        WHEN r.contract_id IN (SELECT contract_id FROM plan_item) THEN 'plan_exists'
        WHEN deliveries > 1 AND deliveries > (SELECT min(i.quantity)
        FROM contract_item i WHERE i.contract_id = r.contract_id)
            THEN 'quantity_too_small'
    END AS fault
    FROM (SELECT DISTINCT * FROM request_log WHERE kind = 'schedule') r
    LEFT JOIN contract c ON c.contract_id = r.contract_id AND c.kind = 'delivery'
), decided AS (
    SELECT *, if(n > 0 AND seq > min(seq) FILTER (fault IS NULL) OVER (PARTITION BY contract_id), 'plan_exists', fault)
                  AS reason
    FROM checked
), planned AS (
    SELECT seq, beer_id, quantity AS whole, (quantity * 1000)::BIGINT // (n * 1000::BIGINT) AS part,
           unnest(generate_series(1, n))::INT AS delivery_no
    FROM decided JOIN contract_item USING (contract_id)
    WHERE reason IS NULL
)
SELECT seq, contract_id, reason, beer_id, delivery_no,
       if(delivery_no = n, whole - part * (n - 1), part)::DECIMAL(12, 3) AS quantity,
       contract_date + delivery_no * interval_days AS planned_date
FROM decided LEFT JOIN planned USING (seq)
