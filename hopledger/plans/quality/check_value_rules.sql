WITH checks (table_name, row_key, verdicts) AS (
    SELECT 'employee', employee_id::VARCHAR, MAP {'dismiss_date': dismiss_date < hire_date} FROM employee
    UNION ALL
    SELECT 'warehouse', warehouse_id::VARCHAR, MAP {'capacity': capacity <= 0} FROM warehouse
    UNION ALL
    SELECT 'partner', partner_id::VARCHAR, MAP {'founded_year': founded_year > 2026} FROM partner
    UNION ALL
    SELECT 'beer', beer_id::VARCHAR, MAP {
        'alcohol_pct': alcohol_pct < 0 OR alcohol_pct > 100, 'drinkability': drinkability < 0 OR drinkability > 10,
        'rating': rating < 0 OR rating > 10, 'volume_l': volume_l <= 0,
        'last_price_usd': last_price_usd < 0, 'last_price_rub': last_price_rub < 0,
        'wholesale_price_rub': wholesale_price_rub < 0, 'retail_price_rub': retail_price_rub < 0
    } FROM beer
    UNION ALL
    SELECT 'warehouse_stock', warehouse_id || '/' || beer_id, MAP {'quantity': quantity < 0} FROM warehouse_stock
    UNION ALL
    SELECT 'contract', contract_id::VARCHAR, MAP {
        'total_amount_usd': total_amount_usd <= 0, 'exchange_rate': exchange_rate <= 0,
        'end_date': end_date < contract_date
    } FROM contract
    UNION ALL
    SELECT 'contract_item', contract_id || '/' || beer_id, MAP {'quantity': quantity <= 0, 'price': price <= 0}
    FROM contract_item
    UNION ALL
    SELECT 'plan_item', contract_id || '/' || item_no, MAP {'amount_usd': amount_usd <= 0, 'quantity': quantity <= 0}
    FROM plan_item
    UNION ALL
    SELECT 'payment', payment_id::VARCHAR, MAP {'amount': amount <= 0, 'exchange_rate': exchange_rate <= 0} FROM payment
    UNION ALL
    SELECT 'invoice_line', invoice_id || '/' || beer_id,
           MAP {'quantity': quantity <= 0, 'price_usd': price_usd < 0, 'price_rub': price_rub < 0}
    FROM invoice_line
    UNION ALL
    SELECT 'transfer_line', document_id || '/' || beer_id,
           MAP {'quantity': quantity <= 0, 'actual_price': actual_price < 0}
    FROM transfer_line
)
SELECT DISTINCT table_name, unnest([v.key FOR v IN map_entries(verdicts) IF v.value]) AS column_name, row_key
FROM checks
