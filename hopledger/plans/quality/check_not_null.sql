WITH checks (table_name, row_key, verdicts) AS (
    SELECT 'employee', employee_id::VARCHAR, MAP {'full_name': full_name IS NULL} FROM employee
    UNION ALL
    SELECT 'partner', partner_id::VARCHAR, MAP {
        'country': kind = 'brewery' AND country IS NULL,
        'city': city IS NULL AND NOT (street IS NULL AND latitude IS NULL AND longitude IS NULL)
    } FROM partner
    UNION ALL
    SELECT 'beer', beer_id::VARCHAR, MAP {'style': style IS NULL, 'alcohol_pct': alcohol_pct IS NULL} FROM beer
    UNION ALL
    SELECT 'contract', contract_id::VARCHAR,
           MAP {'total_amount_usd': total_amount_usd IS NULL, 'exchange_rate': exchange_rate IS NULL}
    FROM contract WHERE kind = 'purchase'
    UNION ALL
    SELECT 'plan_item', contract_id || '/' || item_no,
           MAP {'due_date': due_date IS NULL, 'amount_usd': amount_usd IS NULL}
    FROM plan_item WHERE kind = 'instalment'
    UNION ALL
    SELECT 'plan_item', contract_id || '/' || item_no,
           MAP {'beer_id': beer_id IS NULL, 'quantity': quantity IS NULL, 'is_completed': is_completed IS NULL}
    FROM plan_item WHERE kind = 'delivery'
    UNION ALL
    SELECT 'payment', payment_id::VARCHAR,
           MAP {'exchange_rate': exchange_rate IS NULL, 'purchase_type': purchase_type IS NULL,
               'item_nos': item_nos IS NULL}
    FROM payment WHERE kind = 'outgoing'
)
SELECT table_name, unnest([v.key FOR v IN map_entries(verdicts) IF v.value]) AS column_name, row_key FROM checks
