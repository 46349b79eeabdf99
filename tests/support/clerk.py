"""A brute-force reference model of request processing that applies one request at a time to plain dicts."""

import json
import math
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

from hopledger.business import POSITIONS, PURCHASE_TYPES, REQUEST_KINDS, TODAY
from hopledger.sources.schema import RECORD_TABLES, TABLES
from tests.support.datasets import read_table

CENT = Decimal("0.01")


class RequestRejected(Exception):
    pass


def reject_if(condition, reason):
    if condition:
        raise RequestRejected(reason)


def all_positive(*values):
    return all(value is not None and value > 0 for value in values)


def round_half_up(value, step=CENT):
    return value.quantize(step, ROUND_HALF_UP, Context(prec=100))


def round_half_even(value):
    return value.quantize(CENT, ROUND_HALF_EVEN)


def haversine(origin, destination):
    delta_lat, delta_lon = (
        math.radians(origin[axis] - destination[axis])
        for axis in ("latitude", "longitude")
    )
    cos_product = math.cos(math.radians(origin["latitude"])) * math.cos(
        math.radians(destination["latitude"])
    )
    return math.sin(delta_lat / 2) ** 2 + cos_product * math.sin(delta_lon / 2) ** 2


def located(place):
    return (
        place is not None
        and place["latitude"] is not None
        and place["longitude"] is not None
    )


def parse_payload_fields(request):
    try:
        fields = json.loads(request["payload"] or "")
    except ValueError:
        fields = None
    reject_if(not isinstance(fields, dict), "bad_json")
    return fields


def is_number(text):
    return re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)


def resolve_employee_id(request, default):
    return default if request["employee_id"] is None else request["employee_id"]


class ReferenceModel:
    """Applies requests to an in-memory dataset. Each request kind is handled by the method of the same name."""

    def __init__(self, dataset_dir):
        self.tables = {name: {} for name in RECORD_TABLES}
        for name in RECORD_TABLES:
            for row in read_table(dataset_dir, name):
                self.add(name, row)
        self.last_ids = {
            name: max((key[0] for key in rows), default=0)
            for name, rows in self.tables.items()
        }
        self.calls = {}
        for row in read_table(dataset_dir, "request_log"):
            is_multi_row = row["kind"] in ("receipt", "buy", "sell")
            self.calls.setdefault(
                (row["kind"], row["call_id"] if is_multi_row else row["seq"]), []
            ).append(row)
        self.invoices = {}
        self.placements = {}
        self.scheduled = set()

    def work(self, kinds=None):
        """Apply the requests in order and return their outcomes, keyed by each request's first `seq`."""
        outcomes = {}
        for (kind, _), rows in self.calls.items():
            if kinds is None or kind in kinds:
                try:
                    reject_if(kind not in REQUEST_KINDS, "unknown_kind")
                    getattr(self, kind)(*rows)
                    outcomes[rows[0]["seq"]] = "applied"
                except RequestRejected as rejection:
                    outcomes[rows[0]["seq"]] = str(rejection)
        return outcomes

    def add(self, table, source=(), **values):
        values = dict(source, **values)
        row = {name: values.get(name) for name in TABLES[table].schema.names}
        self.tables[table][tuple(row[name] for name in TABLES[table].key)] = row

    def new_id(self, table):
        self.last_ids[table] += 1
        return self.last_ids[table]

    def get(self, table, *key, kind=None):
        row = self.tables[table].get(key)
        return row if row and kind in (None, row.get("kind")) else None

    def find(self, table, **filters):
        return [
            row
            for row in self.tables[table].values()
            if all(row[name] == filters[name] for name in filters)
        ]

    def received(self, contract_id, beer_id):
        return sum(
            line["quantity"]
            for line in self.find(
                "invoice_line", contract_id=contract_id, beer_id=beer_id
            )
        )

    def change_stock(self, warehouse_id, beer_id, delta):
        row = self.get("warehouse_stock", warehouse_id, beer_id)
        if row:
            row["quantity"] = (
                row["quantity"] + delta
                if delta > 0
                else max(0, row["quantity"] + delta)
            )
        elif delta > 0:
            self.add(
                "warehouse_stock",
                warehouse_id=warehouse_id,
                beer_id=beer_id,
                quantity=delta,
            )

    def rooms(self):
        free_capacity = {
            warehouse["warehouse_id"]: warehouse["capacity"]
            for warehouse in self.find("warehouse")
        }
        for (warehouse_id, _), row in self.tables["warehouse_stock"].items():
            if warehouse_id in free_capacity:
                free_capacity[warehouse_id] -= row["quantity"]
        return free_capacity

    def nearest_with_room(self, request):
        reject_if(not all_positive(request["quantity"]), "bad_quantity")
        brewery_id = (self.get("beer", request["beer_id"]) or {}).get("brewery_id")
        origin = self.get(
            "partner",
            (
                request["partner_id"]
                if request["purchase_type"] == "order"
                else brewery_id
            ),
        )
        reject_if(not located(origin), "no_origin")
        available = [
            self.get("warehouse", key)
            for key, free in self.rooms().items()
            if free >= request["quantity"]
        ]
        candidates = list(filter(located, available))
        reject_if(not candidates, "no_room")
        return min(
            candidates,
            key=lambda warehouse: (
                haversine(origin, warehouse),
                warehouse["warehouse_id"],
            ),
        )

    def place(self, request):
        self.placements[request["seq"]] = self.nearest_with_room(request)[
            "warehouse_id"
        ]

    def move(self, request):
        stock_key = request["warehouse_id"], request["beer_id"]
        reject_if(None in stock_key or not request["quantity"], "invalid_value")
        self.change_stock(*stock_key, request["quantity"])

    def rate(self, request):
        reject_if(not all_positive(request["exchange_rate"]), "invalid_value")

    def receipt(self, *items):
        contract_id = items[0]["contract_id"]
        warehouse_id = items[0]["warehouse_id"]
        contract = self.get("contract", contract_id, kind="purchase")
        reject_if(
            not contract or contract["exchange_rate"] is None, "contract_not_found"
        )
        reject_if(not self.get("warehouse", warehouse_id), "warehouse_not_found")
        quantity_by_beer = {}
        for item in items:
            beer_id, quantity, price = (
                item["beer_id"],
                item["quantity"],
                item["price_usd"],
            )
            contract_item = self.get("contract_item", contract_id, beer_id)
            reject_if(not contract_item, "not_in_contract")
            reject_if(price not in (None, contract_item["price"]), "price_mismatch")
            prior_quantity = self.received(contract_id, beer_id) + quantity_by_beer.get(
                beer_id, 0
            )
            reject_if(
                quantity is not None
                and prior_quantity + quantity > contract_item["quantity"],
                "over_quantity",
            )
            reject_if(price is None or not all_positive(quantity), "invalid_value")
            reject_if(beer_id in quantity_by_beer, "duplicate_line")
            quantity_by_beer[beer_id] = quantity
        header = dict(
            invoice_id=self.new_id("invoice_line"),
            contract_id=contract_id,
            warehouse_id=warehouse_id,
        )
        lines = [
            dict(
                item,
                price_rub=round_half_up(item["price_usd"] * contract["exchange_rate"]),
            )
            for item in items
        ]
        for line in lines:
            self.add("invoice_line", line, invoice_date=TODAY, **header)
        totals = [
            round_half_up(sum(line["quantity"] * line[price] for line in lines))
            for price in ("price_usd", "price_rub")
        ]
        self.invoices[items[0]["seq"]] = (header["invoice_id"], *totals)

    def line(self, request):
        lines = self.find("invoice_line", invoice_id=request["invoice_id"])
        reject_if(not lines, "not_in_contract")
        header = {
            name: min(line[name] for line in lines)
            for name in ("contract_id", "warehouse_id", "invoice_date")
        }
        item_key = (header["contract_id"], request["beer_id"])
        quantity = request["quantity"]
        item = self.get("contract_item", *item_key)
        reject_if(not item, "not_in_contract")
        reject_if(
            quantity is not None
            and self.received(*item_key) + quantity > item["quantity"],
            "over_quantity",
        )
        prices = request["price_usd"], request["price_rub"]
        reject_if(
            not all_positive(quantity) or None in prices or min(prices) < 0,
            "invalid_value",
        )
        reject_if(
            self.get("invoice_line", request["invoice_id"], request["beer_id"]),
            "duplicate_line",
        )
        self.add("invoice_line", request, **header)

    def payment(self, request):
        contract = self.get("contract", request["contract_id"], kind="purchase")
        instalment = self.get(
            "plan_item", request["contract_id"], request["item_no"], kind="instalment"
        )
        reject_if(not contract or not instalment, "instalment_not_found")
        reject_if(contract["is_paid"], "already_paid")
        is_valid = (
            self.get("employee", request["employee_id"])
            and request["purchase_type"] in PURCHASE_TYPES
        )
        reject_if(
            not is_valid
            or not all_positive(request["amount_usd"], request["exchange_rate"]),
            "invalid_value",
        )
        terms = {name: request[name] for name in ("exchange_rate", "purchase_type")}
        self.pay(
            request, "outgoing", request["amount_usd"], [request["item_no"]], **terms
        )
        paid = sum(
            row["amount"]
            for row in self.find(
                "payment", contract_id=request["contract_id"], kind="outgoing"
            )
        )
        contract["is_paid"] = (
            contract["total_amount_usd"] is not None
            and paid >= contract["total_amount_usd"]
        )

    def pay(self, request, kind, amount, item_nos, **overrides):
        defaults = dict(
            contract_id=request["contract_id"], accountant_id=request["employee_id"]
        )
        defaults |= dict(
            payment_date=request["request_date"], recorded_at=request["recorded_at"]
        )
        self.add(
            "payment",
            defaults | overrides,
            payment_id=self.new_id("payment"),
            kind=kind,
            amount=amount,
            item_nos=item_nos,
        )

    def schedule(self, request):
        contract_id = request["contract_id"]
        count = request["deliveries"]
        interval = request["interval_days"]
        reject_if(not all_positive(count), "bad_count")
        contract = self.get("contract", contract_id, kind="delivery")
        reject_if(not contract, "contract_not_found")
        reject_if(
            contract_id in self.scheduled
            or self.find("plan_item", contract_id=contract_id),
            "plan_exists",
        )
        items = sorted(
            self.find("contract_item", contract_id=contract_id),
            key=lambda item: item["beer_id"],
        )
        reject_if(
            count > 1 and any(item["quantity"] < count for item in items),
            "quantity_too_small",
        )
        self.scheduled.add(contract_id)
        delivery_items = [
            (delivery_no, item) for delivery_no in range(1, count + 1) for item in items
        ]
        for item_no, (delivery_no, item) in enumerate(delivery_items, 1):
            base_quantity = item["quantity"] // count
            quantity = (
                base_quantity
                if delivery_no < count
                else item["quantity"] - base_quantity * (count - 1)
            )
            due = (
                None
                if interval is None
                else contract["contract_date"] + timedelta(delivery_no * interval)
            )
            self.add(
                "plan_item",
                item,
                item_no=item_no,
                kind="delivery",
                quantity=quantity,
                due_date=due,
                is_completed=False,
            )

    def prepay(self, request):
        reject_if(request["employee_id"] is None, "no_accountant")
        contract_id = request["contract_id"]
        contract = self.get("contract", contract_id, kind="delivery")
        reject_if(not contract, "contract_not_found")
        reject_if(
            contract["is_paid"]
            or self.find("payment", contract_id=contract_id, kind="incoming"),
            "already_paid",
        )
        items = self.find("contract_item", contract_id=contract_id)
        reject_if(not items, "no_items")
        plan = self.find("plan_item", contract_id=contract_id, kind="delivery")
        reject_if(not plan, "no_plan")
        amount = round_half_up(sum(item["quantity"] * item["price"] for item in items))
        reject_if(abs(amount) >= 10**12, "overflow")
        self.pay(request, "incoming", amount, sorted(item["item_no"] for item in plan))
        contract["is_paid"] = True

    def send(self, request, plan_item, price, manager_id):
        details = dict(
            warehouse_id=request["warehouse_id"],
            sales_manager_id=manager_id,
            actual_price=price,
        )
        details |= dict(
            transfer_date=request["request_date"], recorded_at=request["recorded_at"]
        )
        self.add(
            "transfer_line",
            plan_item,
            document_id=self.new_id("transfer_line"),
            **details
        )

    def ship(self, request):
        contract_id = request["contract_id"]
        contract = self.get("contract", contract_id, kind="delivery")
        reject_if(not contract, "contract_not_found")
        reject_if(
            not self.get("warehouse", request["warehouse_id"]), "warehouse_not_found"
        )
        reject_if(request["employee_id"] is None, "no_manager")
        plan = sorted(
            self.find("plan_item", contract_id=contract_id),
            key=lambda item: item["item_no"],
        )
        for item in plan:
            contract_item = self.get("contract_item", contract_id, item["beer_id"])
            shipped_lines = self.find(
                "transfer_line", contract_id=contract_id, item_no=item["item_no"]
            )
            if (
                item["kind"] == "delivery"
                and all_positive(item["quantity"])
                and contract_item
                and not shipped_lines
            ):
                self.send(request, item, contract_item["price"], request["employee_id"])
                item["is_completed"] = True
        contract["is_completed"] |= bool(plan) and all(
            item["is_completed"] for item in plan
        )

    def cancel(self, request):
        contract_id = request["contract_id"]
        reject_if(not self.get("contract", contract_id), "contract_not_found")
        blocking_tables = ("payment", "invoice_line", "transfer_line")
        reject_if(
            any(self.find(name, contract_id=contract_id) for name in blocking_tables),
            "blocked",
        )
        for name in ("contract", "contract_item", "plan_item"):
            self.tables[name] = {
                key: row
                for key, row in self.tables[name].items()
                if key[0] != contract_id
            }

    def check_order(self, items, partner_kind):
        beer_ids = [item["beer_id"] for item in items]
        reject_if(
            not self.get("partner", items[0]["partner_id"], kind=partner_kind),
            "partner_not_found",
        )
        reject_if(
            not self.get("warehouse", items[0]["warehouse_id"]), "warehouse_not_found"
        )
        reject_if(
            not all(self.get("beer", beer_id) for beer_id in beer_ids), "beer_not_found"
        )
        reject_if(len(set(beer_ids)) < len(beer_ids), "duplicate_line")
        reject_if(
            not all_positive(*(item["quantity"] for item in items)), "invalid_value"
        )

    def sign(self, order, kind, manager_id, **terms):
        contract_id = self.new_id("contract")
        terms |= dict(
            partner_id=order["partner_id"],
            manager_id=manager_id,
            contract_date=order["request_date"],
        )
        self.add(
            "contract",
            terms,
            contract_id=contract_id,
            kind=kind,
            is_paid=True,
            is_completed=True,
        )
        return dict(order, contract_id=contract_id, employee_id=4)

    def buy(self, *items):
        self.check_order(items, "brewery")
        rate = items[0]["exchange_rate"]
        order_date = items[0]["request_date"]
        reject_if(
            not all_positive(rate, *(item["price_usd"] for item in items)),
            "invalid_value",
        )
        total = round_half_even(
            sum(item["quantity"] * item["price_usd"] for item in items)
        )
        max_wholesale = round_half_even(
            round_half_even(max(item["price_usd"] for item in items) * rate) * 13 / 10
        )
        reject_if(
            round_half_even(total / 2) >= 10**10 or max_wholesale >= 10**12, "overflow"
        )
        order = self.sign(
            items[0],
            "purchase",
            resolve_employee_id(items[0], 2),
            total_amount_usd=total,
            exchange_rate=rate,
        )
        for item_no in (1, 2):
            due = order_date + timedelta(30 * item_no)
            amount = round_half_even(total / 2)
            plan_item = dict(contract_id=order["contract_id"], item_no=item_no)
            self.add(
                "plan_item",
                plan_item,
                kind="instalment",
                due_date=due,
                amount_usd=amount,
            )
            self.pay(
                order,
                "outgoing",
                amount,
                [item_no],
                payment_date=due,
                exchange_rate=rate,
                purchase_type="initiative",
            )
        invoice_id = self.new_id("invoice_line")
        for item in items:
            line = order | {
                name: item[name] for name in ("beer_id", "quantity", "price_usd")
            }
            cost = round_half_even(item["price_usd"] * rate)
            self.add("contract_item", line, price=item["price_usd"])
            self.add(
                "invoice_line",
                line,
                invoice_id=invoice_id,
                invoice_date=order_date,
                price_rub=cost,
            )
            self.change_stock(order["warehouse_id"], item["beer_id"], item["quantity"])
            self.get("beer", item["beer_id"]).update(
                last_price_usd=item["price_usd"],
                last_price_rub=cost,
                wholesale_price_rub=round_half_even(cost * 13 / 10),
            )

    def sell(self, *items):
        self.check_order(items, "venue")
        prices = [
            self.get("beer", item["beer_id"])["wholesale_price_rub"] or Decimal(300)
            for item in items
        ]
        total = round_half_up(
            sum(item["quantity"] * price for item, price in zip(items, prices))
        )
        reject_if(abs(total) >= 10**12, "overflow")
        manager_id = resolve_employee_id(items[0], 3)
        order = self.sign(items[0], "delivery", manager_id)
        for item_no, (item, price) in enumerate(zip(items, prices), 1):
            line = dict(
                contract_id=order["contract_id"],
                item_no=item_no,
                beer_id=item["beer_id"],
                quantity=item["quantity"],
            )
            self.add("contract_item", line, price=price)
            self.add(
                "plan_item",
                line,
                kind="delivery",
                due_date=order["request_date"],
                is_completed=True,
            )
            self.send(order, line, price, manager_id)
            self.change_stock(order["warehouse_id"], item["beer_id"], -item["quantity"])
        self.pay(order, "incoming", total, list(range(1, len(items) + 1)))

    def hire(self, request):
        fields = parse_payload_fields(request)
        reject_if(fields.get("full_name") is None, "missing")
        reject_if(fields.get("position_code") not in POSITIONS, "unknown_position")
        passport = fields.get("passport_number")
        reject_if(
            passport is not None and self.find("employee", passport_number=passport),
            "passport_taken",
        )
        self.add(
            "employee",
            fields,
            employee_id=self.new_id("employee"),
            hire_date=request["request_date"],
            is_active=True,
        )

    def dismiss(self, request):
        employee = self.get("employee", request["employee_id"])
        reject_if(not employee, "employee_not_found")
        reject_if(employee["dismiss_date"], "already_dismissed")
        reject_if(employee["hire_date"] > request["request_date"], "not_yet_hired")
        employee.update(dismiss_date=request["request_date"], is_active=False)

    def new_beer(self, request):
        fields = parse_payload_fields(request)
        reject_if(
            None in map(fields.get, ("name", "brewery", "style", "alcohol_pct")),
            "missing",
        )
        reject_if(len(fields["name"]) > 300, "too_long")
        limits = dict(
            alcohol_pct=Decimal("100.0"),
            rating=Decimal("10.0"),
            last_price_usd=Decimal("9999999999.99"),
        )
        provided_fields = [name for name in limits if fields.get(name) is not None]
        reject_if(
            not all(is_number(fields[name]) for name in provided_fields), "bad_number"
        )
        numeric_values = {
            name: round_half_up(Decimal(fields[name]), limits[name])
            for name in provided_fields
        }
        reject_if(
            not all(
                0 <= numeric_values[name] <= limits[name] for name in provided_fields
            ),
            "out_of_range",
        )
        reject_if(not self.find("beer", style=fields["style"]), "unknown_style")
        breweries = self.find("partner", kind="brewery", partner_name=fields["brewery"])
        reject_if(
            len(breweries) != 1, "ambiguous_brewery" if breweries else "unknown_brewery"
        )
        attributes = dict(
            beer_name=fields["name"],
            style=fields["style"],
            brewery_id=breweries[0]["partner_id"],
        )
        self.add("beer", numeric_values, beer_id=self.new_id("beer"), **attributes)

    def new_contract(self, request):
        fields = {
            "contract_date": str(TODAY),
            "is_paid": "false",
        } | parse_payload_fields(request)
        limits = dict(
            total_amount_usd=Decimal("999999999999.99"),
            exchange_rate=Decimal("999999.9999"),
        )
        reject_if(
            None
            in map(
                fields.get, ("brewery", "passport", "contract_date", "is_paid", *limits)
            ),
            "missing",
        )
        try:
            parsed_date = date.fromisoformat(fields["contract_date"])
        except ValueError:
            parsed_date = None
        has_valid_types = fields["is_paid"] in ("true", "false") and all(
            is_number(fields[name]) for name in limits
        )
        reject_if(
            str(parsed_date) != fields["contract_date"] or not has_valid_types,
            "bad_value",
        )
        values = {
            name: round_half_up(Decimal(fields[name]), limit)
            for name, limit in limits.items()
        }
        reject_if(
            not all(0 < values[name] <= limit for name, limit in limits.items()),
            "out_of_range",
        )
        breweries = self.find("partner", kind="brewery", partner_name=fields["brewery"])
        reject_if(len(breweries) != 1, "brewery_unresolved")
        managers = self.find("employee", passport_number=fields["passport"])
        reject_if(len(managers) != 1, "manager_unresolved")
        values |= dict(
            partner_id=breweries[0]["partner_id"],
            manager_id=managers[0]["employee_id"],
            contract_date=parsed_date,
        )
        flags = dict(is_paid=fields["is_paid"] == "true", is_completed=False)
        self.add(
            "contract",
            values,
            contract_id=self.new_id("contract"),
            kind="purchase",
            **flags
        )
