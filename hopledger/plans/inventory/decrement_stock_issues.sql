WITH outgoing AS (
    SELECT warehouse_id, beer_id, -sum(quantity) AS issued
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE kind = 'move' AND quantity < 0
    GROUP BY ALL
)
SELECT warehouse_id, beer_id, if(issued IS NULL, s.quantity, greatest(s.quantity - issued, 0)) AS quantity,
       coalesce(issued, 0) AS issued_qty, if(issued > s.quantity, issued - s.quantity, 0) AS shortfall_qty
FROM warehouse_stock s LEFT JOIN outgoing USING (warehouse_id, beer_id)
