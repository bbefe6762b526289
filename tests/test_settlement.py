from __future__ import annotations

from decimal import Decimal

from starmart.plans.order_rules import DeliveryTariff, with_delivery_fees
from starmart.plans.settlement import settle_orders
from starmart.scenarios.orders import apply_vouchers, price_order_lines
from starmart.sources.extracts import Extracts
from starmart.sources.operational import ORDER_AMOUNTS
from starmart.sources.stored import StoredTable
from tests.builders import to_decimals, rows_of, write_tables


def write_orders(folder) -> str:
    delivery_fields = {"order_type": "DELIVERY", "address_id": 1}
    return write_tables(
        folder,
        menu_item=[{"price": 27.5}],
        member_address=[{"address_id": 1, "state": "Halvenna"}],
        delivery_company=[{"base_fee": 4}],
        voucher=[
            {
                "voucher_id": 1,
                "voucher_type": "PERCENT",
                "discount_amount": 12.5,
                "min_order_amount": 55,
            },
            {"voucher_id": 2, "voucher_type": "FIXED", "discount_amount": 500},
        ],
        customer_order=[
            {"order_id": 1, "voucher_id": 1, "group_order_id": 1, **delivery_fields},
            {"order_id": 2, "voucher_id": 1},
            {
                "order_id": 3,
                "voucher_id": 2,
                "payment_status": "UNPAID",
                **delivery_fields,
            },
            {"order_id": 4, "voucher_id": 404, "order_type": "DELIVERY"},
        ],
        order_item=[
            {"order_item_id": 1, "order_id": 1, "quantity": 2},
            {"order_item_id": 2, "order_id": 2},
            {"order_item_id": 3, "order_id": 3},
            {"order_item_id": 4, "order_id": 4, "item_id": 404},
        ],
        delivery=[
            {"delivery_id": 1, "order_id": 1, "surcharge_flag": "Y"},
            {
                "delivery_id": 2,
                "order_id": 3,
                "surcharge_flag": "Y",
                "waiver_flag": "Y",
            },
        ],
        group_order_participant=[{"participant_id": 1, "group_order_id": 1}],
    )


def test_settlement_applies_rules_in_order_and_builds_derived_tables(spark, tmp_path):
    tables = settle_orders(spark, write_orders(tmp_path), tmp_path / "settled")
    assert [
        list(row)
        for row in rows_of(tables["customer_order"], "order_id", *ORDER_AMOUNTS)
    ] == [
        to_decimals(1, 55, 7.5, 6.88, 55.62),
        to_decimals(2, 27.5, 0, 0, 27.5),
        to_decimals(3, 27.5, 0, 27.5, 0),
        to_decimals(4, 0, 0, 0, 0),
    ]
    assert rows_of(tables["order_item"], "order_item_id") == [(1,), (2,), (3,)]
    assert rows_of(tables["delivery"], "delivery_id", "order_id", "delivery_fee") == [
        (1, 1, 7.5),
        (2, 3, 0),
    ]
    assert rows_of(tables["group_order_participant"], "individual_total") == [
        (Decimal("55.62"),)
    ]
    assert rows_of(tables["voucher_redemption"], "order_id", "discount_applied") == [
        (1, Decimal("6.88"))
    ]
    payments = rows_of(
        tables["payment"], "payment_id", "payment_amount", "transaction_ref"
    )
    assert payments[:2] == [(1, Decimal("55.62"), "TXN000001"), (2, 27.5, None)]
    assert rows_of(tables["lookup_errors"]) == [
        ("customer_order", 4, "UNKNOWN_ADDRESS"),
        ("customer_order", 4, "UNKNOWN_VOUCHER"),
        ("order_item", 4, "UNKNOWN_ITEM"),
    ]


def test_individual_rules_write_all_rows_and_lookup_errors(spark, tmp_path):
    source = write_orders(tmp_path)
    assert price_order_lines(spark, source, f"{tmp_path}/lines").count() == 3
    assert rows_of(StoredTable(spark, tmp_path / "lines", "lookup_errors").read()) == [
        ("order_item", 4, "UNKNOWN_ITEM")
    ]
    assert apply_vouchers(spark, source, f"{tmp_path}/orders").count() == 3
    assert StoredTable(spark, tmp_path / "orders", "customer_order").read().count() == 4
    assert rows_of(
        StoredTable(spark, tmp_path / "orders", "lookup_errors").read(), "row_id"
    ) == [(4,)]


def test_delivery_fees_use_custom_tariff(spark, tmp_path):
    table_names = ("customer_order", "member_address", "delivery", "delivery_company")
    flat_tariff = DeliveryTariff(
        basket_fees={},
        small_basket_fee=Decimal(0),
        far_states=(),
        near_fee=Decimal(1),
        surcharge=Decimal(10),
    )
    with_fees_df = with_delivery_fees(
        *map(Extracts(spark, write_orders(tmp_path)).latest, table_names), flat_tariff
    )
    assert rows_of(with_fees_df.filter("fee_applies"), "order_id", "delivery_fee") == [
        (1, 15),
        (3, 0),
    ]
