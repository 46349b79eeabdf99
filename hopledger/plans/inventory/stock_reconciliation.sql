WITH received AS (
    SELECT warehouse_id, beer_id, sum(quantity) AS came FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY ALL
), shipped AS (
    SELECT warehouse_id, beer_id, sum(quantity) AS went FROM (SELECT DISTINCT * FROM transfer_line) GROUP BY ALL
)
SELECT warehouse_id, beer_id, coalesce(came, 0) AS received_qty, coalesce(went, 0) AS shipped_qty,
       quantity AS stored_qty, coalesce(quantity, 0) - (received_qty - shipped_qty) AS difference_qty
FROM warehouse_stock FULL JOIN received USING (warehouse_id, beer_id) FULL JOIN shipped USING (warehouse_id, beer_id)
WHERE difference_qty <> 0
