WITH parsed AS (
    SELECT DISTINCT seq, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM request_log
    WHERE kind = 'new_beer'
), typed AS (
    SELECT seq, body, body ->> 'name' AS title, body ->> 'brewery' AS partner_name, body ->> 'style' AS style,
           [body ->> 'alcohol_pct', body ->> 'rating', body ->> 'last_price_usd'] AS numbers,
           try_cast(numbers[1] AS DECIMAL(4, 1)) AS alcohol, try_cast(numbers[2] AS DECIMAL(3, 1)) AS stars,
           try_cast(numbers[3] AS DECIMAL(12, 2)) AS price
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN title IS NULL OR partner_name IS NULL OR style IS NULL OR numbers[1] IS NULL THEN 'missing'
        WHEN length(title) > 300 THEN 'too_long'
        WHEN NOT list_bool_and([regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?') FOR n IN numbers]) THEN 'bad_number'
        WHEN (alcohol BETWEEN 0 AND 100) IS NOT TRUE
          OR numbers[2] IS NOT NULL AND (stars BETWEEN 0 AND 10) IS NOT TRUE
          OR numbers[3] IS NOT NULL AND (price >= 0) IS NOT TRUE THEN 'out_of_range'
        WHEN style NOT IN (SELECT b.style FROM beer b WHERE b.style IS NOT NULL) THEN 'unknown_style'
        WHEN ids IS NULL THEN 'unknown_brewery'
        WHEN len(ids) > 1 THEN 'ambiguous_brewery'
    END AS reason
    FROM typed
    LEFT JOIN (SELECT partner_name, list(partner_id) AS ids FROM partner WHERE kind = 'brewery' GROUP BY ALL)
        USING (partner_name)
)
SELECT seq, reason, added.* EXCLUDE (seq)
FROM judged LEFT JOIN (
    SELECT seq, (SELECT coalesce(max(beer_id), 0) FROM beer) + row_number() OVER (ORDER BY seq) AS beer_id,
           title AS beer_name, ids[1] AS brewery_id, alcohol AS alcohol_pct, stars AS rating, price AS last_price_usd
    FROM judged
    WHERE reason IS NULL
) added USING (seq)
