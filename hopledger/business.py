"""Business constants and trading terms. Jobs use the dates and terms as overridable defaults."""

from datetime import date
from decimal import Decimal

# Reporting period. Jobs never read the system clock, so reruns are deterministic.
PERIOD_START = date(2026, 1, 1)
TODAY = date(2026, 9, 30)

# Allowed values for enum columns.
VENUE_TYPES = ("bar", "pub", "brasserie", "club", "shop")
PURCHASE_TYPES = ("initiative", "order", "stock_balance")
POSITIONS = ("director", "purchase_manager", "sales_manager", "accountant")
POSITION_NAMES = {code: code.replace("_", " ").capitalize() for code in POSITIONS}
REQUEST_KINDS = (
    "receipt",
    "line",
    "payment",
    "schedule",
    "buy",
    "sell",
    "prepay",
    "ship",
    "move",
    "place",
    "cancel",
    "rate",
    "new_beer",
    "new_contract",
    "hire",
    "dismiss",
)
PAYLOAD_KINDS = ("new_beer", "new_contract", "hire")

# Prices and payment terms.
WHOLESALE_MARKUP = Decimal("1.3")
RETAIL_MARKUP = Decimal("1.15")
FALLBACK_PRICE_RUB = Decimal("300.00")
INSTALMENT_DAYS = (30, 60)

# A venue with no purchases for more than this many days is considered paused.
PAUSE_DAYS = 90

MAX_NAME_LENGTH = 300

# IDs of the founding employees, used as default signers when a request does not specify one.
PURCHASE_MANAGER_ID = 2
SALES_MANAGER_ID = 3
ACCOUNTANT_ID = 4


def count_period_days(period_start: date, today: date) -> int:
    """Return the number of days from `period_start` to `today`, inclusive."""
    if today < period_start:
        raise ValueError(
            f"today ({today}) lies before the period start ({period_start})"
        )
    return (today - period_start).days + 1
