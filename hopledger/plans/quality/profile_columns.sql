WITH shipments AS (
    SELECT * REPLACE (epoch_us(recorded_at) AS recorded_at) FROM transfer_line
), figures AS (
    SELECT 'transfer_line' AS table_name, * FROM (UNPIVOT (
        SELECT {total: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} FROM shipments
    ) ON COLUMNS(*) INTO NAME column_name VALUE f)
    UNION ALL
    SELECT 'warehouse_stock', * FROM (UNPIVOT (
        SELECT {total: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} FROM warehouse_stock
    ) ON COLUMNS(*) INTO NAME column_name VALUE f)
    UNION ALL
    SELECT 'contract', * FROM (UNPIVOT (
        SELECT {total: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} FROM contract
    ) ON COLUMNS(*) INTO NAME column_name VALUE f)
)
SELECT table_name, column_name, f.total AS row_count, f.total - f.filled AS null_count, f.different AS distinct_count,
       f.low AS min_value, f.high AS max_value
FROM figures
