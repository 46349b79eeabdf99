WITH checks (table_name, row_key, excess) AS (
    SELECT 'employee', employee_id, MAP {
        'position_code': len(position_code) - 50, 'full_name': len(full_name) - 300, 'phone': len(phone) - 30,
        'passport_number': len(passport_number) - 50
    } FROM employee
    UNION ALL
    SELECT 'warehouse', warehouse_id, MAP {
        'code': len(code) - 50, 'city': len(city) - 200, 'street': len(street) - 300, 'phone': len(phone) - 30,
        'manager_name': len(manager_name) - 300
    } FROM warehouse
    UNION ALL
    SELECT 'partner', partner_id, MAP {
        'partner_name': len(partner_name) - 300, 'country': len(country) - 100, 'city': len(city) - 200,
        'street': len(street) - 300, 'phone': len(phone) - 30, 'status': len(status) - 50
    } FROM partner
    UNION ALL
    SELECT 'beer', beer_id, MAP {
        'beer_name': len(beer_name) - 300, 'style': len(style) - 100, 'color': len(color) - 50,
        'container': len(container) - 100
    } FROM beer
    UNION ALL
    SELECT 'payment', payment_id, MAP {'account_num': len(account_num) - 100} FROM payment
)
SELECT table_name, unnest([e.key FOR e IN map_entries(excess) IF e.value > 0]) AS column_name,
       row_key::VARCHAR AS row_key
FROM checks
