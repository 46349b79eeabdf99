WITH staff AS (
    SELECT *, CASE WHEN full_name IS NULL THEN 'not_null' WHEN dismiss_date < hire_date THEN 'check' END AS fault,
           position_code IN ('director', 'purchase_manager', 'sales_manager', 'accountant') AS has_position
    FROM employee
), partners AS (
    SELECT *, CASE WHEN kind = 'brewery' AND country IS NULL THEN 'not_null'
                   WHEN length(partner_name) > 300 THEN 'too_long'
                   WHEN founded_year > 2026 THEN 'check'
                   WHEN venue_type NOT IN ('bar', 'pub', 'brasserie', 'club', 'shop') THEN 'enum' END AS fault
    FROM partner
), judged (table_name, fault) AS (
    SELECT 'employee', CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (SELECT * FROM staff o WHERE o.passport_number = s.passport_number
                     AND o.employee_id < s.employee_id AND o.fault IS NULL AND o.has_position) THEN 'unique'
        WHEN NOT has_position THEN 'foreign_key' END
    FROM staff s
    UNION ALL
    SELECT 'warehouse', CASE
        WHEN capacity <= 0 THEN 'check'
        WHEN EXISTS (SELECT * FROM warehouse o WHERE o.code = w.code
                     AND o.warehouse_id < w.warehouse_id AND o.capacity > 0) THEN 'unique' END
    FROM warehouse w
    UNION ALL
    SELECT 'partner', fault FROM partners
    UNION ALL
    SELECT 'beer', CASE
        WHEN style IS NULL OR alcohol_pct IS NULL THEN 'not_null'
        WHEN length(beer_name) > 300 THEN 'too_long'
        WHEN alcohol_pct > 100 OR greatest(drinkability, rating) > 10 OR volume_l <= 0
          OR least(alcohol_pct, drinkability, rating) < 0
          OR least(last_price_usd, last_price_rub, wholesale_price_rub, retail_price_rub) < 0 THEN 'check'
        WHEN brewery_id NOT IN (SELECT partner_id FROM partners WHERE kind = 'brewery' AND fault IS NULL)
            THEN 'foreign_key' END
    FROM beer
)
SELECT table_name, coalesce(fault, 'loaded') AS outcome, count(*) AS row_count FROM judged GROUP BY ALL
