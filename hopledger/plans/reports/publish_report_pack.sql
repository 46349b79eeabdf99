WITH lines AS (
    SELECT DISTINCT * FROM transfer_line
), overdue AS (
    SELECT round(sum(amount_usd * c.exchange_rate) FILTER (due_date < DATE '2026-09-30' AND paid IS NULL), 2) AS rub
    FROM plan_item i
    JOIN contract c USING (contract_id)
    JOIN partner p USING (partner_id)
    LEFT JOIN (
        SELECT DISTINCT contract_id, unnest(item_nos) AS item_no, true AS paid FROM payment WHERE kind = 'outgoing'
    ) USING (contract_id, item_no)
    WHERE i.kind = 'instalment' AND c.kind = 'purchase' AND p.kind = 'brewery'
    GROUP BY partner_name
), totals (report_name, row_count, total) AS (
    SELECT 'stock_cover', (SELECT count(*) FROM beer), sum(quantity)
    FROM lines JOIN beer USING (beer_id) WHERE transfer_date >= DATE '2026-01-01'
    UNION ALL
    SELECT 'product_profitability', (SELECT count(*) FROM beer), sum(quantity) FROM lines JOIN beer USING (beer_id)
    UNION ALL
    SELECT 'payables_calendar', count(*), sum(rub)::DECIMAL(38, 3) FROM overdue
    UNION ALL
    SELECT 'product_supply_profile', (SELECT count(*) FROM beer), sum(quantity)
    FROM warehouse_stock JOIN beer USING (beer_id)
    UNION ALL
    SELECT 'customer_activity', count(DISTINCT partner_id), sum(quantity)
    FROM lines JOIN contract c USING (contract_id) JOIN partner p USING (partner_id)
    WHERE transfer_date >= DATE '2026-01-01' AND c.kind = 'delivery' AND p.kind = 'venue'
)
SELECT report_name, row_count, coalesce(total, 0) AS control_total FROM totals
