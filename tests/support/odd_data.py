"""A small edge-case dataset with nulls, ties, duplicates, dangling foreign keys, unknown kinds and skewed keys.

All values, including the passport numbers and malformed payloads, are synthetic test data.
"""

import json
import random
from datetime import date, timedelta

from hopledger.business import POSITIONS, PURCHASE_TYPES, VENUE_TYPES
from hopledger.sources.schema import TABLES

EMPLOYEES = [1, 2, 3, 4, 5, 6, 9, 12]
WAREHOUSES = [1, 2, 3, 5, 8, 9]
PARTNERS = [*range(1, 29), 2**40]
BEERS = [1, 2, 3, 4, 5, 6, 7, 8, 0, -4, 2**35]
CONTRACTS = list(range(1, 91))
UNKNOWN_ID = 2**50

NAMES = [
    "Бочка",
    " бочка",
    "БОЧКА  ",
    "Old  Mill",
    "old mill",
    "Ёж",
    "",
    "\U0001f37a",
    "￮",
    "x" * 301,
]
PASSPORTS = ["ZZ00 01", "ZZ00 02", "ZZ00 03", "ZZ00 04", "zz00 01", ""]
UNIQUE_PASSPORTS = ["ZZ00 05", "ZZ00 06"]
NEW_PASSPORTS = ["ZZ00 11", "ZZ00 12", "ZZ00 13"]
RATES = ["88.5", "90", "91.2345", "100.005"]
RAW_NUMERIC_INPUTS = [
    "5",
    "4.95",
    "9.949",
    "10.05",
    "-0.04",
    "0.004",
    "007.5",
    "1e1",
    " 5",
    "5\n",
    "5.",
    "٥",
    "9" * 45,
]
BROKEN_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"name": "cut',
    '{"name": "a"} trailing',
    "{'name': 'a'}",
]


class _RandomValueGenerator(random.Random):
    def usually(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def hot(self, ids, *edge_cases):
        """Pick an ID with skew: the first ID is the hot key, chosen about a third of the time."""
        return self.usually(
            ids[0] if self.random() < 0.33 else self.choice(ids),
            UNKNOWN_ID,
            *edge_cases,
        )

    def day(self):
        base_date = self.choice(
            [
                date(2025, 6, 30),
                date(2026, 1, 1),
                date(2026, 4, 1),
                date(2026, 7, 1),
                date(2026, 9, 30),
            ]
        )
        return base_date + timedelta(self.choice([-91, -90, -31, -30, -1, 0, 0, 1, 2]))

    def entered(self, event_date):
        return f"{event_date + timedelta(self.choice([0, 0, 30, 31]))}T{self.choice(['00:00:00', '23:59:59'])}"

    def quantity(self, *edge_cases):
        return self.usually(
            self.choice(["0.5", "1", "2.125", "3", "7", "20"]),
            "0",
            "-3",
            "0.001",
            *edge_cases,
        )

    def price(self, *edge_cases):
        return self.usually(
            self.choice(["2.01", "2.01", "2.01", "5.55", "0.05"]),
            "0",
            "-1.25",
            *edge_cases,
        )

    def rate(self):
        return self.usually(self.choice(RATES), None, "0", "-1")

    def place(self):
        return dict(
            city=self.usually(self.choice(["Тверь", "тверь ", "Omsk"]), None, ""),
            street=self.choice([None, "Main 1"]),
            latitude=self.usually(self.choice(["55.75", "59.9", "-33.5"]), None),
            longitude=self.usually(self.choice(["37.6", "30.25", "179.5"]), None),
        )


def _generate_master_tables(rng):
    return dict(
        employee=[
            dict(
                employee_id=row_id,
                position_code=rng.usually(rng.choice(POSITIONS), "trainee"),
                full_name=rng.usually("Somebody", None),
                passport_number=rng.choice([*PASSPORTS, None]),
                hire_date=rng.choice([date(2020, 1, 1), rng.day()]),
                dismiss_date=rng.choice([None, None, rng.day()]),
                is_active=rng.random() < 0.8,
            )
            for row_id in EMPLOYEES[:-2]
        ]
        + [
            dict(employee_id=row_id, passport_number=passport)
            for row_id, passport in zip(EMPLOYEES[-2:], UNIQUE_PASSPORTS)
        ],
        warehouse=[
            dict(
                warehouse_id=row_id,
                code=f"WH{row_id % 7}",
                capacity=rng.usually(90, 0),
                **rng.place(),
            )
            for row_id in WAREHOUSES
        ],
        partner=[
            dict(
                partner_id=row_id,
                kind=(
                    "brewery"
                    if row_id % 4 == 1
                    else "agent" if row_id == 28 else "venue"
                ),
                partner_name=(
                    rng.choice([f"Firm {row_id}", rng.choice(NAMES)])
                    if row_id > 9
                    else f"Firm {row_id}"
                ),
                country=rng.usually(rng.choice(["Чехия", "unknown"]), None),
                founded_year=rng.usually(2026, 2027, None),
                phone=rng.choice(
                    [
                        None,
                        "n/a",
                        "12-34-56",
                        f"+0 (00) 000-{row_id // 2:02}",
                        f"000000{row_id // 3:02}",
                    ]
                ),
                venue_type=rng.usually(rng.choice(VENUE_TYPES), None, "Bar", ""),
                **rng.place(),
            )
            for row_id in PARTNERS
        ],
        beer=[
            dict(
                beer_id=row_id,
                brewery_id=rng.hot(PARTNERS[::4], 2),
                beer_name=rng.choice(NAMES),
                style=rng.usually(rng.choice(["Ale", "Stout"]), None),
                alcohol_pct=rng.usually("100", None, "100.1"),
                rating=rng.usually("10", None, "-0.1"),
                last_price_usd=rng.price(None),
                wholesale_price_rub=rng.choice([None, "0", "245.75", "310.01"]),
                retail_price_rub=rng.price(None),
            )
            for row_id in BEERS
        ],
        warehouse_stock=[
            dict(
                warehouse_id=rng.hot(WAREHOUSES),
                beer_id=rng.hot(BEERS),
                quantity=rng.quantity("-9", "-9"),
            )
            for _ in range(60)
        ],
    )


def _generate_document_tables(rng):
    tables = {
        name: []
        for name in (
            "contract",
            "contract_item",
            "plan_item",
            "payment",
            "invoice_line",
            "transfer_line",
        )
    }
    for row_id in [*CONTRACTS, UNKNOWN_ID]:
        is_purchase = row_id % 2 == 1
        beer_ids = (
            rng.sample([*BEERS, UNKNOWN_ID], rng.choice([0, 1, 3, 5]))
            if row_id > 2
            else BEERS
        )
        tables["contract"].append(
            dict(
                contract_id=row_id,
                kind=(
                    rng.usually("purchase" if is_purchase else "delivery", "loan")
                    if row_id > 2
                    else _get_contract_kind(is_purchase)
                ),
                partner_id=rng.hot(PARTNERS[::4] if is_purchase else PARTNERS[1:]),
                manager_id=rng.hot(EMPLOYEES),
                contract_date=rng.day(),
                end_date=rng.choice([None, None, rng.day()]),
                total_amount_usd=rng.usually(
                    rng.choice(["100.01", "100.03", "20"]), None, "0"
                ),
                exchange_rate=rng.rate() if row_id > 2 else RATES[0],
                is_paid=row_id > 2 and rng.random() < 0.15,
                is_completed=rng.random() < 0.3,
            )
        )
        for item_no, beer_id in enumerate(beer_ids, 1):
            item = dict(contract_id=row_id, beer_id=beer_id)
            quantity = rng.quantity("150") if row_id > 2 else "150"
            tables["contract_item"].append(
                dict(item, quantity=quantity, price=rng.usually("2.01", "5.55", "0"))
            )
            if row_id % 5 in (1, 2, 3):
                plan_item = dict(
                    contract_id=row_id,
                    item_no=item_no,
                    due_date=rng.usually(rng.day(), None),
                )
                instalment = dict(
                    kind="instalment", amount_usd=rng.usually("50.01", None, "0")
                )
                delivery = dict(
                    kind=rng.usually("delivery", "visit", "instalment"),
                    beer_id=rng.usually(beer_id, None),
                    quantity=rng.quantity(None),
                    is_completed=rng.usually(rng.random() < 0.5, None),
                )
                tables["plan_item"].append(
                    plan_item | (instalment if is_purchase else delivery)
                )
    tables["contract"].pop()

    for row_id in range(1, 91):
        is_purchase = row_id % 2 == 1
        event_date = rng.day()
        tables["payment"].append(
            dict(
                payment_id=row_id,
                kind=rng.usually("outgoing" if is_purchase else "incoming", "refund"),
                contract_id=_contract(rng, is_purchase, 40),
                item_nos=rng.usually(
                    rng.choices(range(1, 4), k=1 if is_purchase else 3),
                    None,
                    [],
                    [2, 1],
                    [None, 1],
                ),
                accountant_id=rng.hot(EMPLOYEES),
                payment_date=event_date,
                amount=rng.price("50.01"),
                exchange_rate=rng.rate(),
                purchase_type=rng.usually(rng.choice(PURCHASE_TYPES), None, "order "),
                recorded_at=rng.entered(event_date),
            )
        )
    for row_id in range(1, 301):
        is_purchase, event_date = row_id <= 40, rng.day()
        header = dict(
            contract_id=_contract(rng, is_purchase, 40),
            warehouse_id=rng.hot(WAREHOUSES),
        )
        transfer = dict(
            document_id=row_id - 40,
            item_no=rng.randint(1, 4),
            sales_manager_id=rng.hot(EMPLOYEES),
        )
        for _ in range(rng.randint(1, 3)):
            line = dict(
                header,
                beer_id=rng.hot(BEERS),
                quantity=rng.quantity(),
                recorded_at=rng.entered(event_date),
            )
            line["contract_id"] = rng.usually(header["contract_id"], 3)
            if is_purchase:
                prices = dict(price_usd=rng.price(), price_rub=rng.price("177.89"))
                tables["invoice_line"].append(
                    dict(line, invoice_id=row_id, invoice_date=event_date, **prices)
                )
            else:
                tables["transfer_line"].append(
                    dict(
                        line,
                        transfer_date=event_date,
                        actual_price=rng.price(),
                        **transfer,
                    )
                )
    tables["transfer_line"].append(
        dict(document_id=-1, beer_id=2, contract_id=2, quantity="999999.999")
    )
    return tables


def _get_contract_kind(is_purchase):
    return "purchase" if is_purchase else "delivery"


def _contract(rng, is_purchase, max_id=len(CONTRACTS)):
    return rng.hot(CONTRACTS[0 if is_purchase else 1 : max_id : 2], 3, 4)


def _generate_payload(rng, **fields):
    payload = {
        name: rng.usually(value, None, value, value)
        for name, value in fields.items()
        if rng.random() < 0.95
    }
    return rng.usually(
        json.dumps(payload, ensure_ascii=rng.random() < 0.5), *BROKEN_PAYLOADS
    )


def _generate_request_rows(rng, kind):
    """Yield the request log rows for a single request."""
    brewery = rng.usually(f"Firm {rng.choice([1, 5, 9])}", *NAMES)
    passport = rng.choice(PASSPORTS + UNIQUE_PASSPORTS * 3 + NEW_PASSPORTS * 2)

    def pick_number():
        return rng.choice(
            RAW_NUMERIC_INPUTS if rng.random() < 0.3 else RAW_NUMERIC_INPUTS[:3]
        )

    payloads = {
        "new_beer": dict(
            name=rng.choice(NAMES), brewery=brewery, style=rng.usually("Ale", "ale")
        )
        | dict(
            alcohol_pct=pick_number(),
            rating=pick_number(),
            last_price_usd=pick_number(),
        ),
        "new_contract": dict(
            brewery=brewery,
            passport=passport,
            total_amount_usd=pick_number(),
            exchange_rate=pick_number(),
        )
        | dict(
            contract_date=rng.usually("2024-02-29", "2026-02-29", "2026-8-1"),
            is_paid=rng.usually("true", "TRUE"),
        ),
        "hire": dict(
            full_name="Newcomer",
            position_code=rng.usually("director", "boss"),
            passport_number=passport,
        ),
    }
    sample_uniformly = (
        kind in ("schedule", "prepay", "ship", "cancel") and rng.random() < 0.8
    )
    contract_id = (
        rng.choice(CONTRACTS[39::2])
        if sample_uniformly
        else _contract(rng, kind in ("receipt", "payment", "cancel"))
    )
    header = dict(
        kind=kind,
        request_date=rng.day(),
        employee_id=rng.hot(EMPLOYEES, None),
        partner_id=rng.hot(PARTNERS[::4] if kind == "buy" else PARTNERS[1:], None),
        contract_id=rng.usually(contract_id, None),
        item_no=rng.usually(rng.randint(1, 2), None, 99),
        invoice_id=rng.hot(range(1, 41), None),
        warehouse_id=rng.hot(WAREHOUSES, None),
        amount_usd=rng.price(None, "50.01"),
        exchange_rate=rng.rate(),
        purchase_type=rng.usually(rng.choice(PURCHASE_TYPES), None, "Order"),
        deliveries=rng.usually(rng.choice([1, 1, 3]), None, 0, -1),
        interval_days=rng.usually(7, None, 0, -2),
        payload=_generate_payload(rng, **payloads[kind]) if kind in payloads else None,
    )
    for _ in range(rng.randint(1, 3) if kind in ("receipt", "buy", "sell") else 1):
        quantity = (
            rng.choice(["-15", "-2", "5", "0.5"]) if kind == "move" else rng.quantity()
        )
        yield dict(
            header,
            warehouse_id=rng.usually(header["warehouse_id"], 2),
            beer_id=rng.hot(BEERS, None),
            quantity=rng.usually(quantity, None, "0"),
            price_usd=rng.usually("2.01", None, "5.55", "-1"),
            price_rub=rng.price(None),
        )


def _requests(rng):
    counts = dict(
        receipt=120,
        line=120,
        payment=90,
        move=150,
        place=60,
        buy=25,
        sell=35,
        rate=12,
        memo=3,
    )
    counts |= dict(
        schedule=40,
        prepay=40,
        ship=40,
        cancel=20,
        new_beer=40,
        new_contract=50,
        hire=20,
        dismiss=20,
    )
    timestamped_rows = []
    for call_id, kind in enumerate(
        kind for kind, count in counts.items() for _ in range(count)
    ):
        start_time = rng.random()
        for position, row in enumerate(_generate_request_rows(rng, kind)):
            timestamped_rows.append(
                (start_time + position * 0.01, dict(row, call_id=call_id))
            )
    return [
        dict(row, seq=int(timestamp * 2**40)) for timestamp, row in timestamped_rows
    ]


def _repair_hot_key_rows(tables):
    """Make the most frequently referenced rows valid, so the loaders do not reject nearly every record."""
    address = dict(city="Omsk", street="Main 1", latitude="55.75", longitude="37.6")
    tables["employee"][0].update(
        position_code="director", full_name="Somebody", dismiss_date=None
    )
    tables["warehouse"][0].update(address, capacity=90)
    for row in tables["partner"][:2]:
        row.update(address, country="Чехия", founded_year=1900, venue_type=None)
    for row in tables["beer"][:4]:
        row.update(
            brewery_id=1,
            beer_name="Ёж",
            style="Ale",
            alcohol_pct=5,
            rating=9,
            last_price_usd=2,
            retail_price_rub=9,
        )
    for row in tables["contract"][:2]:
        row.update(
            partner_id=row["contract_id"],
            manager_id=1,
            end_date=None,
            total_amount_usd="100.01",
        )


def generate_edge_case_tables(seed):
    """Generate rows for all twelve tables. Only the key and nullability constraints are guaranteed to hold."""
    rng = _RandomValueGenerator(seed)
    tables = (
        _generate_master_tables(rng)
        | _generate_document_tables(rng)
        | {"request_log": _requests(rng)}
    )
    _repair_hot_key_rows(tables)
    for name, table in TABLES.items():
        unique_rows = list(
            {
                tuple(row[column] for column in table.key): row for row in tables[name]
            }.values()
        )
        tables[name] = unique_rows + (
            rng.choices(unique_rows, k=len(unique_rows) // 8) if table.repeats else []
        )
        rng.shuffle(tables[name])
    return tables
