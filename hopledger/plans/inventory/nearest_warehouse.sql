WITH sites AS (
    SELECT warehouse_id, latitude, longitude, capacity - coalesce(sum(quantity), 0) AS room
    FROM warehouse LEFT JOIN warehouse_stock USING (warehouse_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY warehouse_id, latitude, longitude, capacity
), requests AS (
    SELECT DISTINCT seq, coalesce(quantity, 0) AS needed, if(purchase_type = 'order', partner_id, brewery_id) AS origin
    FROM request_log LEFT JOIN beer USING (beer_id)
    WHERE kind = 'place'
), choices AS (
    SELECT seq, s.warehouse_id, room >= needed AS fits,
           2 * 6371 * asin(sqrt(
               sin(radians(s.latitude - p.latitude) / 2) ** 2
               + cos(radians(p.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - p.longitude) / 2) ** 2
           )) AS km
    FROM requests
    LEFT JOIN partner p ON p.partner_id = origin
    LEFT JOIN sites s ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
)
SELECT seq, first(warehouse_id ORDER BY km, warehouse_id) AS nearest_id,
       first(warehouse_id ORDER BY km, warehouse_id) FILTER (fits) AS chosen_id, min(km) FILTER (fits) AS distance_km
FROM choices
GROUP BY seq
