WITH items AS (
    SELECT contract_id, i.quantity AS ordered, least(i.quantity, coalesce(sum(l.quantity), 0)) AS delivered,
           count(*) FILTER (price_usd <> price) AS off_price, min(invoice_date) AS arrived
    FROM contract_item i LEFT JOIN (SELECT DISTINCT * FROM invoice_line) l USING (contract_id, beer_id)
    GROUP BY contract_id, beer_id, i.quantity
), contracts AS (
    SELECT contract_id, partner_id, sum(ordered) AS ordered, sum(delivered) AS delivered, sum(off_price) AS off_price,
           min(arrived - contract_date) AS lead_days
    FROM contract LEFT JOIN items USING (contract_id)
    WHERE kind = 'purchase'
    GROUP BY contract_id, partner_id
)
SELECT partner_id AS brewery_id, count(contract_id) AS contract_count, coalesce(sum(ordered), 0) AS ordered_qty,
       coalesce(sum(delivered), 0) AS delivered_qty,
       round(((delivered_qty * 100000000)::HUGEINT // nullif(ordered_qty * 1000, 0)::HUGEINT) * 0.001, 2) AS fill_pct,
       coalesce(sum(off_price), 0)::BIGINT AS off_price_lines, median(lead_days)::DECIMAL(12, 1) AS median_lead_days
FROM partner LEFT JOIN contracts USING (partner_id)
WHERE kind = 'brewery'
GROUP BY partner_id
