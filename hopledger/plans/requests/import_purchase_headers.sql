WITH parsed AS (
    SELECT DISTINCT seq, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM request_log
    WHERE kind = 'new_contract'
), typed AS (
    SELECT seq, body, body ->> 'brewery' AS partner_name, body ->> 'passport' AS passport_number,
           if('contract_date' IN json_keys(body), body ->> 'contract_date', '2026-09-30') AS dated,
           if('is_paid' IN json_keys(body), body ->> 'is_paid', 'false') AS paid,
           body ->> 'total_amount_usd' AS total, body ->> 'exchange_rate' AS rate
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN (partner_name || passport_number || dated || paid || total || rate) IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(dated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR dated < '0001'
          OR try_cast(dated AS DATE) IS NULL OR paid NOT IN ('true', 'false')
          OR NOT regexp_full_match(total, '-?[0-9]+(\.[0-9]+)?')
          OR NOT regexp_full_match(rate, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
        WHEN (try_cast(total AS DECIMAL(14, 2)) > 0 AND try_cast(rate AS DECIMAL(10, 4)) > 0) IS NOT TRUE
            THEN 'out_of_range'
        WHEN len(breweries) IS DISTINCT FROM 1 THEN 'brewery_unresolved'
        WHEN len(managers) IS DISTINCT FROM 1 THEN 'manager_unresolved'
    END AS reason
    FROM typed
    LEFT JOIN (SELECT partner_name, list(partner_id) AS breweries FROM partner WHERE kind = 'brewery' GROUP BY ALL)
        USING (partner_name)
    LEFT JOIN (SELECT passport_number, list(employee_id) AS managers FROM employee GROUP BY ALL) USING (passport_number)
)
SELECT seq, reason, added.* EXCLUDE (seq)
FROM judged LEFT JOIN (
    SELECT seq, (SELECT coalesce(max(contract_id), 0) FROM contract) + row_number() OVER (ORDER BY seq) AS contract_id,
           breweries[1] AS partner_id, managers[1] AS manager_id, dated::DATE AS contract_date,
           total::DECIMAL(14, 2) AS total_amount_usd, rate::DECIMAL(10, 4) AS exchange_rate, paid = 'true' AS is_paid
    FROM judged
    WHERE reason IS NULL
) added USING (seq)
