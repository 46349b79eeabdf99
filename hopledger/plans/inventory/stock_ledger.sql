WITH RECURSIVE moves AS MATERIALIZED (
    SELECT seq, warehouse_id, beer_id, quantity AS delta,
           row_number() OVER (PARTITION BY warehouse_id, beer_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE kind = 'move' AND quantity <> 0 AND warehouse_id IS NOT NULL AND beer_id IS NOT NULL
), ledger (warehouse_id, beer_id, step, balance) AS (
    SELECT warehouse_id, beer_id, 0::BIGINT, quantity::DECIMAL(38, 3)
    FROM moves LEFT JOIN warehouse_stock USING (warehouse_id, beer_id)
    WHERE step = 1
    UNION ALL
    SELECT m.warehouse_id, m.beer_id, m.step,
           CASE WHEN delta > 0 THEN coalesce(balance, 0) + delta
                WHEN balance IS NOT NULL THEN greatest(balance + delta, 0) END
    FROM ledger l JOIN moves m ON m.warehouse_id = l.warehouse_id AND m.beer_id = l.beer_id AND m.step = l.step + 1
)
SELECT seq, warehouse_id, beer_id, delta, balance AS balance_after
FROM moves JOIN ledger USING (warehouse_id, beer_id, step)
