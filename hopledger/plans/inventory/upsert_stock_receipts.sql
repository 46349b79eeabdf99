WITH incoming AS (
    SELECT warehouse_id, beer_id, sum(quantity) AS added
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE kind = 'move' AND quantity > 0 AND warehouse_id IS NOT NULL AND beer_id IS NOT NULL
    GROUP BY ALL
)
SELECT warehouse_id, beer_id, coalesce(s.quantity, 0) + coalesce(added, 0) AS quantity, coalesce(added, 0) AS added_qty,
       CASE WHEN added IS NULL THEN 'unchanged' WHEN s.quantity IS NULL THEN 'inserted'
           ELSE 'updated' END AS merge_action
FROM warehouse_stock s FULL JOIN incoming USING (warehouse_id, beer_id)
