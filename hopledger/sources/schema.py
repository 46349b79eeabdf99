"""Schemas, primary keys and foreign keys of the twelve source tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
INSTANT = TimestampType()
QUANTITY = DecimalType(12, 3)
USD = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)
RATE = DecimalType(10, 4)
DEGREES = DecimalType(9, 6)
CAPACITY = DecimalType(12, 2)
ALCOHOL = DecimalType(4, 1)
SCORE = DecimalType(3, 1)
DENSITY = DecimalType(6, 3)
LITRES = DecimalType(5, 3)


@dataclass(frozen=True)
class SourceTable:
    """A table's schema and primary key. If `repeats` is set, the table may contain exact duplicate rows."""

    schema: StructType
    key: tuple[str, ...]
    repeats: bool = False


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TABLES = {
    "employee": SourceTable(
        columns(
            employee_id=ID,
            position_code=TEXT,
            full_name=TEXT,
            phone=TEXT,
            passport_number=TEXT,
            hire_date=DATE,
            dismiss_date=DATE,
            is_active=FLAG,
        ),
        key=("employee_id",),
    ),
    "warehouse": SourceTable(
        columns(
            warehouse_id=ID,
            code=TEXT,
            city=TEXT,
            street=TEXT,
            latitude=DEGREES,
            longitude=DEGREES,
            capacity=CAPACITY,
            phone=TEXT,
            manager_name=TEXT,
            contact_info=TEXT,
        ),
        key=("warehouse_id",),
    ),
    "partner": SourceTable(
        columns(
            partner_id=ID,
            kind=TEXT,
            partner_name=TEXT,
            country=TEXT,
            city=TEXT,
            street=TEXT,
            latitude=DEGREES,
            longitude=DEGREES,
            founded_year=INT,
            phone=TEXT,
            venue_type=TEXT,
            status=TEXT,
        ),
        key=("partner_id",),
    ),
    "beer": SourceTable(
        columns(
            beer_id=ID,
            brewery_id=ID,
            beer_name=TEXT,
            style=TEXT,
            alcohol_pct=ALCOHOL,
            color=TEXT,
            density=DENSITY,
            drinkability=SCORE,
            rating=SCORE,
            volume_l=LITRES,
            container=TEXT,
            last_price_usd=USD,
            last_price_rub=AMOUNT,
            wholesale_price_rub=AMOUNT,
            retail_price_rub=AMOUNT,
            description=TEXT,
        ),
        key=("beer_id",),
    ),
    "warehouse_stock": SourceTable(
        columns(warehouse_id=ID, beer_id=ID, quantity=QUANTITY),
        key=("warehouse_id", "beer_id"),
    ),
    "contract": SourceTable(
        columns(
            contract_id=ID,
            kind=TEXT,
            partner_id=ID,
            manager_id=ID,
            contract_date=DATE,
            end_date=DATE,
            total_amount_usd=AMOUNT,
            exchange_rate=RATE,
            is_paid=FLAG,
            is_completed=FLAG,
        ),
        key=("contract_id",),
    ),
    "contract_item": SourceTable(
        columns(contract_id=ID, beer_id=ID, quantity=QUANTITY, price=AMOUNT),
        key=("contract_id", "beer_id"),
    ),
    "plan_item": SourceTable(
        columns(
            contract_id=ID,
            item_no=INT,
            kind=TEXT,
            due_date=DATE,
            amount_usd=USD,
            beer_id=ID,
            quantity=QUANTITY,
            is_completed=FLAG,
        ),
        key=("contract_id", "item_no"),
    ),
    "payment": SourceTable(
        columns(
            payment_id=ID,
            kind=TEXT,
            contract_id=ID,
            item_nos=ArrayType(INT),
            accountant_id=ID,
            payment_date=DATE,
            amount=AMOUNT,
            exchange_rate=RATE,
            purchase_type=TEXT,
            account_num=TEXT,
            recorded_at=INSTANT,
        ),
        key=("payment_id",),
    ),
    "invoice_line": SourceTable(
        columns(
            invoice_id=ID,
            beer_id=ID,
            contract_id=ID,
            warehouse_id=ID,
            invoice_date=DATE,
            quantity=QUANTITY,
            price_usd=USD,
            price_rub=AMOUNT,
            recorded_at=INSTANT,
        ),
        key=("invoice_id", "beer_id"),
        repeats=True,
    ),
    "transfer_line": SourceTable(
        columns(
            document_id=ID,
            beer_id=ID,
            contract_id=ID,
            item_no=INT,
            warehouse_id=ID,
            sales_manager_id=ID,
            transfer_date=DATE,
            quantity=QUANTITY,
            actual_price=AMOUNT,
            recorded_at=INSTANT,
        ),
        key=("document_id", "beer_id"),
        repeats=True,
    ),
    "request_log": SourceTable(
        columns(
            seq=ID,
            call_id=ID,
            kind=TEXT,
            request_date=DATE,
            recorded_at=INSTANT,
            employee_id=ID,
            partner_id=ID,
            contract_id=ID,
            item_no=INT,
            invoice_id=ID,
            warehouse_id=ID,
            beer_id=ID,
            quantity=QUANTITY,
            price_usd=USD,
            price_rub=AMOUNT,
            amount_usd=USD,
            exchange_rate=RATE,
            purchase_type=TEXT,
            deliveries=INT,
            interval_days=INT,
            payload=TEXT,
        ),
        key=("seq",),
        repeats=True,
    ),
}

# Tables of business records, excluding the log of change requests.
RECORD_TABLES = tuple(name for name in TABLES if name != "request_log")

# Non-key columns that must not be null, by table.
NOT_NULL_COLUMNS = {
    "employee": ("position_code", "hire_date", "is_active"),
    "warehouse": ("code", "capacity"),
    "partner": ("kind", "partner_name"),
    "beer": ("brewery_id", "beer_name"),
    "warehouse_stock": ("quantity",),
    "contract": (
        "kind",
        "partner_id",
        "manager_id",
        "contract_date",
        "is_paid",
        "is_completed",
    ),
    "contract_item": ("quantity", "price"),
    "plan_item": ("kind",),
    "payment": (
        "kind",
        "contract_id",
        "accountant_id",
        "payment_date",
        "amount",
        "recorded_at",
    ),
    "invoice_line": tuple(TABLES["invoice_line"].schema.names[2:]),
    "transfer_line": tuple(TABLES["transfer_line"].schema.names[2:]),
    "request_log": ("call_id", "kind", "request_date", "recorded_at"),
}

# The parent table that each foreign key column references when it appears in another table.
PARENT_TABLE_BY_COLUMN = {
    "brewery_id": "partner",
    "partner_id": "partner",
    "beer_id": "beer",
    "warehouse_id": "warehouse",
    "contract_id": "contract",
    "manager_id": "employee",
    "accountant_id": "employee",
    "sales_manager_id": "employee",
}


def parents_of(table: str) -> dict[str, str]:
    """Map each of the table's single-column foreign keys to its parent table."""
    names = TABLES[table].schema.names
    return {
        column: parent
        for column, parent in PARENT_TABLE_BY_COLUMN.items()
        if column in names and parent != table
    }
