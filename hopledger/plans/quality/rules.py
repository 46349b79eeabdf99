"""Source table constraints, expressed as SQL conditions. As with SQL CHECK constraints, a null is not a violation."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hopledger.business import MAX_NAME_LENGTH, PURCHASE_TYPES, TODAY, VENUE_TYPES
from hopledger.functions.logic import any_of, is_true

# Required columns, each mapped to a predicate that selects the rows where it must not be null.
REQUIRED_WHERE = {
    "employee": {"full_name": "true"},
    "partner": {
        "country": "kind = 'brewery'",
        "city": "street IS NOT NULL OR latitude IS NOT NULL OR longitude IS NOT NULL",
    },
    "beer": {"style": "true", "alcohol_pct": "true"},
    "contract": dict.fromkeys(
        ("total_amount_usd", "exchange_rate"), "kind = 'purchase'"
    ),
    "plan_item": {
        **dict.fromkeys(("due_date", "amount_usd"), "kind = 'instalment'"),
        **dict.fromkeys(("beer_id", "quantity", "is_completed"), "kind = 'delivery'"),
    },
    "payment": dict.fromkeys(
        ("exchange_rate", "purchase_type", "item_nos"), "kind = 'outgoing'"
    ),
}

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "employee": {
        "position_code": 50,
        "full_name": MAX_NAME_LENGTH,
        "phone": 30,
        "passport_number": 50,
    },
    "warehouse": {
        "code": 50,
        "city": 200,
        "street": 300,
        "phone": 30,
        "manager_name": MAX_NAME_LENGTH,
    },
    "partner": {
        "partner_name": MAX_NAME_LENGTH,
        "country": 100,
        "city": 200,
        "street": 300,
        "phone": 30,
        "status": 50,
    },
    "beer": {"beer_name": MAX_NAME_LENGTH, "style": 100, "color": 50, "container": 100},
    "payment": {"account_num": 100},
}

# Each table's enum column and its allowed values.
ENUMS = {
    "partner": ("venue_type", VENUE_TYPES),
    "payment": ("purchase_type", PURCHASE_TYPES),
    "request_log": ("purchase_type", PURCHASE_TYPES),
}


def _apply_rule_to_columns(rule: str, *columns: str) -> dict[str, str]:
    return {column: f"{column} {rule}" for column in columns}


def get_value_rules(today: date = TODAY) -> dict[str, dict[str, str]]:
    """Return the sign, range and date-order rules, keyed by table and column."""
    return {
        "employee": _apply_rule_to_columns(">= hire_date", "dismiss_date"),
        "warehouse": _apply_rule_to_columns("> 0", "capacity"),
        "partner": _apply_rule_to_columns(f"<= {today.year}", "founded_year"),
        "beer": {
            **_apply_rule_to_columns("BETWEEN 0 AND 100", "alcohol_pct"),
            **_apply_rule_to_columns("BETWEEN 0 AND 10", "drinkability", "rating"),
            **_apply_rule_to_columns("> 0", "volume_l"),
            **_apply_rule_to_columns(
                ">= 0",
                "last_price_usd",
                "last_price_rub",
                "wholesale_price_rub",
                "retail_price_rub",
            ),
        },
        "warehouse_stock": _apply_rule_to_columns(">= 0", "quantity"),
        "contract": _apply_rule_to_columns("> 0", "total_amount_usd", "exchange_rate")
        | _apply_rule_to_columns(">= contract_date", "end_date"),
        "contract_item": _apply_rule_to_columns("> 0", "quantity", "price"),
        "plan_item": _apply_rule_to_columns("> 0", "amount_usd", "quantity"),
        "payment": _apply_rule_to_columns("> 0", "amount", "exchange_rate"),
        "invoice_line": _apply_rule_to_columns("> 0", "quantity")
        | _apply_rule_to_columns(">= 0", "price_usd", "price_rub"),
        "transfer_line": _apply_rule_to_columns("> 0", "quantity")
        | _apply_rule_to_columns(">= 0", "actual_price"),
    }


def violates_value_rule(table: str, today: date = TODAY) -> Column:
    """Return a boolean column that is true when a row violates any of the table's value rules."""
    return is_true(
        any_of(~expr(rule) for rule in get_value_rules(today)[table].values())
    )
