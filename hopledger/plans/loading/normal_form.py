"""The normalised data model: 24 tables with every declared constraint."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import DataType, DecimalType, StructType

from hopledger.business import MAX_NAME_LENGTH, PURCHASE_TYPES, VENUE_TYPES
from hopledger.sources import schema
from hopledger.sources.schema import AMOUNT, DATE, FLAG, ID, QUANTITY, RATE, TEXT, USD


@dataclass(frozen=True)
class FieldSpec:
    """A column and its constraints.

    `check` is the SQL that follows the column's name, and `default` the SQL for an omitted column. In them,
    `{today}` and `{year}` stand for the current date and year.
    """

    data_type: DataType
    required: bool = True
    max_length: int | None = None
    check: str | None = None
    default: str | None = None
    allowed: tuple[str, ...] = ()
    unique: bool = False
    parent: str | None = None
    cascades: bool = False


@dataclass(frozen=True)
class NormalizedTable:
    """A table's columns. Its key is `id`, or else its first two columns."""

    fields: Mapping[str, FieldSpec]

    @property
    def key(self) -> list[str]:
        """The primary key's columns."""
        return ["id"] if "id" in self.fields else list(self.fields)[:2]

    @property
    def schema(self) -> StructType:
        """The stored layout."""
        return schema.columns(
            **{name: field.data_type for name, field in self.fields.items()}
        )

    @property
    def parents(self) -> dict[str, str]:
        """The foreign keys, as column to parent table."""
        return {
            name: field.parent for name, field in self.fields.items() if field.parent
        }


def _entity_table(**fields: FieldSpec) -> NormalizedTable:
    return NormalizedTable({"id": FieldSpec(ID), **fields})


def _lines(**fields: FieldSpec) -> NormalizedTable:
    return NormalizedTable(fields)


def _optional(field: FieldSpec) -> FieldSpec:
    return replace(field, required=False)


def _text(max_length: int | None = None, unique: bool = False) -> FieldSpec:
    return FieldSpec(TEXT, max_length=max_length, unique=unique)


def _positive(data_type: DataType) -> FieldSpec:
    return FieldSpec(data_type, check="> 0")


def _non_negative(data_type: DataType) -> FieldSpec:
    return FieldSpec(data_type, check=">= 0")


def _foreign_key(parent: str) -> FieldSpec:
    return FieldSpec(ID, parent=parent)


def _cascading_foreign_key(parent: str) -> FieldSpec:
    return FieldSpec(ID, parent=parent, cascades=True)


_DATE_DEFAULT_TODAY = FieldSpec(DATE, default="DATE '{today}'")
_FLAG_DEFAULT_FALSE = FieldSpec(FLAG, default="false")
_NAME = _text(MAX_NAME_LENGTH)
_PHONE = _optional(_text(30))
_ADDRESS = _optional(_foreign_key("address"))
_SCORE = _optional(FieldSpec(schema.SCORE, check="BETWEEN 0 AND 10"))

NORMALIZED_TABLES = {
    "country": _entity_table(name=_text(100, unique=True)),
    "address": _entity_table(
        city=_text(200),
        street=_optional(_text(300)),
        latitude=_optional(FieldSpec(schema.DEGREES)),
        longitude=_optional(FieldSpec(schema.DEGREES)),
    ),
    "beer_style": _entity_table(name=_text(100, unique=True)),
    "position_dir": _entity_table(
        code=_text(50, unique=True), name=_text(200, unique=True)
    ),
    "employee": _entity_table(
        position_id=_foreign_key("position_dir"),
        full_name=_NAME,
        phone=_PHONE,
        passport_number=_optional(_text(50, unique=True)),
        hire_date=_DATE_DEFAULT_TODAY,
        dismiss_date=_optional(FieldSpec(DATE, check=">= hire_date")),
        is_active=FieldSpec(FLAG, default="true"),
    ),
    "brewery": _entity_table(
        name=_NAME,
        country_id=_foreign_key("country"),
        address_id=_ADDRESS,
        founded_year=_optional(FieldSpec(schema.INT, check="<= {year}")),
    ),
    "beer": _entity_table(
        brewery_id=_foreign_key("brewery"),
        style_id=_foreign_key("beer_style"),
        name=_NAME,
        alcohol_pct=FieldSpec(schema.ALCOHOL, check="BETWEEN 0 AND 100"),
        color=_optional(_text(50)),
        density=_optional(FieldSpec(schema.DENSITY)),
        drinkability=_SCORE,
        rating=_SCORE,
        volume_l=_optional(_positive(schema.LITRES)),
        container=_optional(_text(100)),
        last_price_usd=_optional(_non_negative(USD)),
        last_price_rub=_optional(_non_negative(AMOUNT)),
        wholesale_price_rub=_optional(_non_negative(AMOUNT)),
        retail_price_rub=_optional(_non_negative(AMOUNT)),
        description=_optional(_text()),
    ),
    "warehouse": _entity_table(
        code=_text(50, unique=True),
        address_id=_ADDRESS,
        capacity=_positive(schema.CAPACITY),
        phone=_PHONE,
        manager_name=_optional(_NAME),
        contact_info=_optional(_text()),
    ),
    "warehouse_stock": _lines(
        warehouse_id=_foreign_key("warehouse"),
        beer_id=_foreign_key("beer"),
        quantity=FieldSpec(QUANTITY, check=">= 0", default="0"),
    ),
    "venue": _entity_table(
        name=_NAME,
        address_id=_ADDRESS,
        phone=_PHONE,
        type=_optional(FieldSpec(TEXT, allowed=VENUE_TYPES)),
        status=_optional(_text(50)),
    ),
    "purchase_contract": _entity_table(
        brewery_id=_foreign_key("brewery"),
        manager_id=_foreign_key("employee"),
        contract_date=_DATE_DEFAULT_TODAY,
        total_amount_usd=_positive(AMOUNT),
        exchange_rate=_positive(RATE),
        is_paid=_FLAG_DEFAULT_FALSE,
        is_completed=_FLAG_DEFAULT_FALSE,
    ),
    "purchase_contract_item": _lines(
        contract_id=_cascading_foreign_key("purchase_contract"),
        beer_id=_foreign_key("beer"),
        quantity=_positive(QUANTITY),
        price_usd=_positive(USD),
    ),
    "payment_plan_item": _entity_table(
        contract_id=_cascading_foreign_key("purchase_contract"),
        due_date=FieldSpec(DATE),
        amount_usd=_positive(USD),
    ),
    "outgoing_payment": _entity_table(
        payment_plan_item_id=_foreign_key("payment_plan_item"),
        accountant_id=_foreign_key("employee"),
        payment_date=FieldSpec(DATE),
        amount_usd=_positive(USD),
        exchange_rate=_positive(RATE),
        purchase_type=FieldSpec(TEXT, allowed=PURCHASE_TYPES),
    ),
    "invoice": _entity_table(
        contract_id=_foreign_key("purchase_contract"),
        warehouse_id=_foreign_key("warehouse"),
        invoice_date=_DATE_DEFAULT_TODAY,
        total_usd=_optional(_non_negative(AMOUNT)),
        total_rub=_optional(_non_negative(DecimalType(16, 2))),
    ),
    "invoice_item": _lines(
        invoice_id=_cascading_foreign_key("invoice"),
        beer_id=_foreign_key("beer"),
        quantity=_positive(QUANTITY),
        price_usd=_non_negative(USD),
        price_rub=_non_negative(AMOUNT),
    ),
    "delivery_contract": _entity_table(
        venue_id=_foreign_key("venue"),
        manager_id=_foreign_key("employee"),
        start_date=FieldSpec(DATE),
        end_date=_optional(FieldSpec(DATE, check=">= start_date")),
        is_paid=_FLAG_DEFAULT_FALSE,
        is_completed=_FLAG_DEFAULT_FALSE,
    ),
    "delivery_contract_item": _lines(
        contract_id=_cascading_foreign_key("delivery_contract"),
        beer_id=_foreign_key("beer"),
        quantity=_positive(QUANTITY),
        price_rub=_positive(AMOUNT),
    ),
    "delivery_plan": _entity_table(
        contract_id=_cascading_foreign_key("delivery_contract"),
        is_completed=_FLAG_DEFAULT_FALSE,
    ),
    "delivery_plan_item": _entity_table(
        plan_id=_cascading_foreign_key("delivery_plan"),
        beer_id=_foreign_key("beer"),
        quantity=_positive(QUANTITY),
        planned_date=_optional(FieldSpec(DATE)),
        is_completed=_FLAG_DEFAULT_FALSE,
    ),
    "incoming_payment": _entity_table(
        contract_id=_foreign_key("delivery_contract"),
        accountant_id=_foreign_key("employee"),
        account_num=_optional(_text(100)),
        amount=_positive(AMOUNT),
        payment_date=_DATE_DEFAULT_TODAY,
    ),
    "incoming_payment_item": _lines(
        payment_id=_cascading_foreign_key("incoming_payment"),
        plan_item_id=_foreign_key("delivery_plan_item"),
    ),
    "transfer_document": _entity_table(
        contract_id=_foreign_key("delivery_contract"),
        plan_item_id=_foreign_key("delivery_plan_item"),
        warehouse_id=_foreign_key("warehouse"),
        sales_manager_id=_foreign_key("employee"),
        transfer_date=_DATE_DEFAULT_TODAY,
    ),
    "transfer_document_item": _lines(
        document_id=_cascading_foreign_key("transfer_document"),
        beer_id=_foreign_key("beer"),
        quantity=_positive(QUANTITY),
        actual_price=_non_negative(AMOUNT),
    ),
}
