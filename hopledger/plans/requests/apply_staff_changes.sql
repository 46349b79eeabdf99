WITH applicants AS (
    SELECT DISTINCT seq, request_date, if(json_valid(payload), payload, NULL) AS body,
           body ->> 'full_name' AS full_name,
           body ->> 'position_code' AS position_code, body ->> 'passport_number' AS passport_number
    FROM request_log
    WHERE kind = 'hire'
), hires AS (
    SELECT * FROM applicants ANTI JOIN employee USING (passport_number)
    WHERE full_name IS NOT NULL AND position_code IN ('director', 'purchase_manager', 'sales_manager', 'accountant')
    QUALIFY passport_number IS NULL OR seq = min(seq) OVER (PARTITION BY passport_number)
), dismissals AS (
    SELECT employee_id, arg_min(request_date, seq) AS last_day
    FROM request_log JOIN employee USING (employee_id)
    WHERE kind = 'dismiss' AND dismiss_date IS NULL AND hire_date <= request_date
    GROUP BY employee_id
)
SELECT employee_id, position_code, full_name, passport_number, hire_date,
       coalesce(last_day, dismiss_date) AS dismiss_date,
       is_active AND last_day IS NULL AS is_active, if(last_day IS NULL, 'none', 'dismissed') AS staff_change
FROM employee LEFT JOIN dismissals USING (employee_id)
UNION ALL
SELECT (SELECT coalesce(max(employee_id), 0) FROM employee) + row_number() OVER (ORDER BY seq),
       position_code, full_name, passport_number, request_date, NULL, true, 'hired'
FROM hires
