WITH RECURSIVE moves AS MATERIALIZED (
    SELECT seq, warehouse_id, beer_id, quantity AS delta,
           row_number() OVER (PARTITION BY warehouse_id, beer_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE kind = 'move' AND quantity <> 0 AND warehouse_id IS NOT NULL AND beer_id IS NOT NULL
), ledger (warehouse_id, beer_id, balance, movement_count, short_issues, last_seq) AS (
    SELECT warehouse_id, beer_id, quantity::DECIMAL(38, 3), 0::BIGINT, 0::BIGINT, NULL::BIGINT
    FROM moves LEFT JOIN warehouse_stock USING (warehouse_id, beer_id)
    WHERE step = 1
    UNION ALL
    SELECT m.warehouse_id, m.beer_id,
           CASE WHEN delta > 0 THEN coalesce(balance, 0) + delta
                WHEN balance IS NOT NULL THEN greatest(balance + delta, 0) END,
           step, short_issues + (delta < 0 AND (balance IS NULL OR -delta > balance))::INT, seq
    FROM ledger l JOIN moves m ON m.warehouse_id = l.warehouse_id AND m.beer_id = l.beer_id
        AND step = movement_count + 1
)
SELECT * FROM ledger QUALIFY movement_count = max(movement_count) OVER (PARTITION BY warehouse_id, beer_id)
