"""Generate small random extracts that are far dirtier than real data. All text is synthetic and deliberately corrupted.

Edge cases include nulls in every nullable column, exact duplicates, negative and very large ids, the id -1,
amounts at the limit of their type, updates on consecutive days, and lines, payments and deliveries that are
reassigned to another order.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

MAX_AMOUNT = Decimal("99999999.99")

_EDGE_DATES = [
    date.fromisoformat(day) + timedelta(days=offset)
    for day in (
        "1999-12-31",
        "2019-03-01",
        "2025-10-01",
        "2025-12-29",
        "2026-03-30",
        "2026-06-28",
        "2026-07-20",
    )
    for offset in range(5)
]
_EDGE_TIMESTAMPS = [
    datetime.fromisoformat(boundary) + timedelta(microseconds=offset)
    for boundary in (
        "2016-01-01",
        "2026-01-01",
        "2026-04-01",
        "2026-07-01",
        "2026-08-01",
        "2027-01-15",
        "2027-02-01",
    )
    for offset in (-1, 0, 1)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows keyed by table name, for :func:`tests.builders.write_tables`."""
    rng = random.Random(seed)
    choice = rng.choice

    def with_outliers(typical: object, *outliers: object, rate: float = 0.12) -> object:
        return choice(outliers) if rng.random() < rate else typical

    def make_ids(count: int) -> list[int]:
        return [-7, -1, 0, *range(1, count - 3), 2**40 + count]

    def random_fk(parent_ids: Sequence[int], nullable: bool = False) -> int | None:
        return (
            None
            if nullable and rng.random() < 0.3
            else with_outliers(choice(parent_ids), 9_000_000_001, rate=0.04)
        )

    def dirty_string(*values: str, nullable: bool = True) -> str | None:
        value = choice(values)
        return with_outliers(
            value,
            f"  {value} ",
            value.lower(),
            value + "\t",
            value + "\u00a0",
            "",
            "  ",
            value * 60,
            *[None] * nullable,
        )

    def random_amount(max_cents: int = 6000) -> Decimal:
        return with_outliers(
            Decimal(rng.randrange(max_cents)) / 100,
            Decimal(0),
            Decimal("0.02"),
            Decimal("-3.35"),
            MAX_AMOUNT,
            rate=0.06,
        )

    def random_timestamp() -> datetime:
        return with_outliers(
            datetime(2025, 7, 1) + timedelta(minutes=rng.randrange(500_000)),
            *_EDGE_TIMESTAMPS,
            rate=0.2,
        )

    def generate_rows(
        key_column: str,
        keys: Sequence[int],
        max_versions: int = 0,
        **generators: Callable[[], object],
    ) -> list[dict]:
        rows = []
        for key in keys:
            row = {
                key_column: key,
                **{name: generate() for name, generate in generators.items()},
            }
            if not max_versions:
                rows.append(row)
                continue
            for extract_date in sorted(
                rng.sample(_EDGE_DATES, rng.randint(1, max_versions))
            ):
                rows += [{**row, "extract_date": extract_date}] * with_outliers(1, 2, 3)
                row |= {
                    name: generate()
                    for name, generate in generators.items()
                    if rng.random() < 0.2
                }
        rng.shuffle(rows)
        return rows

    member_ids = make_ids(30)
    address_ids = make_ids(40)
    restaurant_ids = make_ids(10)
    item_ids = make_ids(40)
    voucher_ids = make_ids(12)
    company_ids = make_ids(8)
    group_ids = make_ids(16)
    order_ids = make_ids(250)
    categories = ("Soup", "soup", "a.b`c", "it's ${env:HOME} \\", "(none)", "麺 🍜")
    return {
        "member_account": generate_rows(
            "member_id",
            member_ids,
            14,
            member_type=lambda: dirty_string("NORMAL", "VIP"),
            full_name=lambda: dirty_string(
                "Ada Example", "Émile |Test=", "🙂" * 100, "x" * 100
            ),
            email=lambda: dirty_string(
                "ÅDA@Example.org",
                "b@example.org",
                "c@example.org",
                "d@example.org",
                "a.b@nodot",
            ),
            registration_date=lambda: with_outliers(
                datetime(2020, 2, 29, 23),
                random_timestamp(),
                datetime(2026, 6, 30),
                rate=0.4,
            ),
            member_status=lambda: dirty_string("ACTIVE", "SUSPENDED", "DEACTIVATED"),
        ),
        "member_address": generate_rows(
            "address_id",
            address_ids,
            member_id=lambda: random_fk(member_ids),
            state=lambda: dirty_string("Halvenna", "Kestrane", "Nearshire", "(none)"),
            is_default=lambda: dirty_string("Y", "N", nullable=False),
        ),
        "restaurant": generate_rows(
            "restaurant_id",
            restaurant_ids,
            8,
            category_name=lambda: dirty_string("Grill", "Bakery"),
            restaurant_name=lambda: dirty_string("Zed's", "Ätna", "🍕 Place", "ｚ"),
            phone_no=lambda: dirty_string("1"),
            halal_status=lambda: dirty_string("HALAL", "NON_HALAL", nullable=False),
            rating_avg=lambda: with_outliers(choice([0, 5, 3.75]), -0.01, 5.01, None),
            location_area=lambda: dirty_string("Old Town"),
        ),
        "menu_item": generate_rows(
            "item_id",
            item_ids,
            14,
            restaurant_id=lambda: random_fk(restaurant_ids),
            category_name=lambda: dirty_string(*categories),
            item_name=lambda: dirty_string("Bun", "Tea", "y" * 150),
            item_desc=lambda: dirty_string("Served warm"),
            item_type=lambda: with_outliers(
                choice(["FOOD", "DRINK"]), " FOOD", "food", None, rate=0.06
            ),
            price=lambda: with_outliers(choice([5, 6, 7]), random_amount(), rate=0.3),
            budget_meal_flag=lambda: with_outliers(
                choice("YN"), "y", "1", None, rate=0.06
            ),
            super_deal_flag=lambda: with_outliers(
                choice("YN"), " n", "", None, rate=0.06
            ),
        ),
        "voucher": generate_rows(
            "voucher_id",
            voucher_ids,
            5,
            voucher_code=lambda: dirty_string("A", "B", "C"),
            voucher_type=lambda: dirty_string(
                "PERCENT", "FIXED", "FREE_DELIVERY", nullable=False
            ),
            discount_amount=lambda: with_outliers(random_amount(12000), None),
            min_order_amount=lambda: with_outliers(random_amount(3000), None),
            voucher_status=lambda: with_outliers(
                "ACTIVE", "INACTIVE", "active", rate=0.2
            ),
        ),
        "delivery_company": generate_rows(
            "delivery_company_id",
            company_ids,
            5,
            company_name=lambda: dirty_string(
                "Swift", "Slow", "Steady", nullable=False
            ),
            base_fee=lambda: with_outliers(random_amount(900), None),
            service_status=lambda: dirty_string("ACTIVE", "INACTIVE", nullable=False),
        ),
        "group_order": generate_rows(
            "group_order_id",
            group_ids,
            leader_member_id=lambda: random_fk(member_ids),
            restaurant_id=lambda: random_fk(restaurant_ids),
            address_id=lambda: random_fk(address_ids, nullable=True),
            invite_code=lambda: dirty_string(*"ABCDEFGH", nullable=False),
            created_datetime=random_timestamp,
            order_type=lambda: dirty_string("DELIVERY", "PICKUP", nullable=False),
            group_status=lambda: dirty_string(
                "OPEN", "CLOSED", "CHECKED_OUT", "CANCELLED", nullable=False
            ),
        ),
        "group_order_participant": generate_rows(
            "participant_id",
            make_ids(30),
            group_order_id=lambda: random_fk(group_ids),
            member_id=lambda: random_fk(member_ids),
            participant_status=lambda: dirty_string(
                "JOINED", "JOINED", "LEFT", nullable=False
            ),
            individual_total=random_amount,
        ),
        "customer_order": generate_rows(
            "order_id",
            order_ids,
            4,
            member_id=lambda: random_fk(member_ids),
            restaurant_id=lambda: random_fk(restaurant_ids),
            voucher_id=lambda: random_fk(voucher_ids, nullable=True),
            address_id=lambda: random_fk(address_ids, nullable=True),
            group_order_id=lambda: random_fk(group_ids, nullable=True),
            order_datetime=random_timestamp,
            order_type=lambda: dirty_string(
                "DELIVERY", "DELIVERY", "PICKUP", nullable=False
            ),
            order_status=lambda: with_outliers(
                "COMPLETED",
                "completed",
                "PENDING",
                "CONFIRMED",
                "PREPARING",
                "OUT_FOR_DELIVERY",
                "REFUNDED",
                rate=0.4,
            ),
            subtotal=lambda: with_outliers(
                random_amount(20000), 55, 90, "0.01", "54.99"
            ),
            delivery_fee=lambda: random_amount(900),
            discount_amount=lambda: random_amount(500),
            total_amount=random_amount,
            payment_status=lambda: dirty_string(
                "PAID", "PAID", "UNPAID", "FAILED", "REFUNDED", nullable=False
            ),
        ),
        "order_item": generate_rows(
            "order_item_id",
            make_ids(550),
            4,
            order_id=lambda: random_fk(order_ids),
            item_id=lambda: random_fk(item_ids),
            quantity=lambda: with_outliers(rng.randint(1, 3), 0, -2, 2**31 - 1),
            unit_price=lambda: with_outliers(
                choice([5, 6, 7]), random_amount(), rate=0.4
            ),
            subtotal=lambda: with_outliers(
                random_amount(), 100, 500, 1000, "1000.01", rate=0.04
            ),
            special_instruction=lambda: dirty_string('say "hi"\nat the door'),
        ),
        "payment": generate_rows(
            "payment_id",
            make_ids(550),
            4,
            order_id=lambda: random_fk(order_ids),
            payment_method=lambda: dirty_string("CARD", "FPX", "EWALLET", "CASH"),
            payment_datetime=random_timestamp,
            payment_amount=random_amount,
            payment_status=lambda: dirty_string("SUCCESS", "SUCCESS", "FAILED"),
            transaction_ref=lambda: dirty_string(f"T{rng.randrange(2000)}"),
        ),
        "delivery": generate_rows(
            "delivery_id",
            make_ids(300),
            3,
            order_id=lambda: random_fk(order_ids),
            delivery_company_id=lambda: random_fk(company_ids),
            address_id=lambda: random_fk(address_ids),
            delivery_status=lambda: dirty_string(
                "DELIVERED", "DELIVERED", "FAILED", nullable=False
            ),
            tracking_note=lambda: dirty_string("left at the gate"),
            delivery_fee=random_amount,
            delivered_datetime=lambda: with_outliers(random_timestamp(), None),
            waiver_flag=lambda: dirty_string("Y", "N", "N"),
            surcharge_flag=lambda: dirty_string("Y", "N"),
        ),
        "nation": generate_rows(
            "n_nationkey",
            range(5),
            n_name=lambda: choice(["Atlantis", "Lemuria", "Mu", "Thule"]),
        ),
        "customer": generate_rows(
            "c_custkey",
            member_ids,
            c_name=lambda: dirty_string("Acme"),
            c_nationkey=lambda: with_outliers(rng.randrange(6), None),
        ),
        "supplier": generate_rows(
            "s_suppkey",
            item_ids,
            s_name=lambda: dirty_string(*"abcdeÄｚ🙂"),
            s_nationkey=lambda: with_outliers(rng.randrange(6), None),
        ),
        "part": generate_rows(
            "p_partkey",
            voucher_ids,
            p_type=lambda: with_outliers(choice(categories), None, rate=0.3),
        ),
        "orders": generate_rows(
            "o_orderkey",
            address_ids,
            o_custkey=lambda: random_fk(member_ids, nullable=True),
            o_orderdate=lambda: with_outliers(random_timestamp(), None),
        ),
        "lineitem": generate_rows(
            "l_orderkey",
            [random_fk(address_ids) for _ in range(120)],
            l_partkey=lambda: random_fk(voucher_ids, nullable=True),
            l_suppkey=lambda: random_fk(item_ids, nullable=True),
            l_extendedprice=lambda: with_outliers(
                choice([1.005, 2.675, -0.125, 1e-9]),
                None,
                float("nan"),
                float("-inf"),
                1e12,
            ),
        ),
    }
