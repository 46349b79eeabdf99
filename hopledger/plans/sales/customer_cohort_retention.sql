WITH active AS (
    SELECT DISTINCT partner_id, date_trunc('month', transfer_date)::DATE AS active_month
    FROM transfer_line JOIN contract USING (contract_id)
    WHERE kind = 'delivery' AND quantity > 0
), cohorts AS (
    SELECT partner_id, min(active_month) AS cohort_month, count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM active
    GROUP BY partner_id
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since, cohort_size,
       count(*) AS active_venues, round((count(*) * 100000 // cohort_size) * 0.001, 2)::DECIMAL(5, 2) AS retention_pct
FROM active JOIN cohorts USING (partner_id)
GROUP BY cohort_month, active_month, cohort_size
