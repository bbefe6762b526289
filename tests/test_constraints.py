from __future__ import annotations

import pytest

from starmart.operators.constraints import (
    audit_constraints,
    find_duplicate_keys,
    rule_scorecard,
    find_rule_violations,
)
from starmart.operators.constraints_sql import build_constraint_audit_sql
from starmart.plans.star import WAREHOUSE_TABLES, Warehouse
from starmart.reports.quality import SCORECARD_RULES, check_rule_scorecard
from starmart.tables import Table, id_field, money_field, text
from starmart.scenarios import loads
from tests.builders import create_dataframe, rows_of
from tests.comparison import assert_matches_sql


def test_rule_is_violated_by_false_but_not_null(spark):
    df = create_dataframe(
        spark,
        "id bigint, a int, b int",
        [(1, 1, 1), (2, -1, None), (3, None, None), (4, -1, -1)],
    )
    rules = {"a_positive": "a > 0", "b_positive": "b > 0"}
    assert rows_of(rule_scorecard(df, rules)) == [
        ("a_positive", 1, 2, 1),
        ("b_positive", 1, 1, 2),
    ]
    assert rows_of(find_rule_violations(df, "id", rules)) == [
        ("a_positive", 2),
        ("a_positive", 4),
        ("b_positive", 4),
    ]


def test_duplicate_check_ignores_all_null_keys_but_not_partially_null_keys(spark):
    rows = [
        (1, None, None),
        (2, None, None),
        (3, "a", None),
        (4, "a", None),
        (5, "", ""),
        (6, "", ""),
        (7, "A", None),
    ]
    duplicates_df = find_duplicate_keys(
        create_dataframe(spark, "id bigint, x string, y string", rows), "id", ["x", "y"]
    )
    assert rows_of(duplicates_df, "first_id", "last_id", "row_count") == [
        (3, 4, 2),
        (5, 6, 2),
    ]


def test_audit_counts_violations_for_every_constraint_type(spark):
    tables = {
        "shop": Table("shop", [id_field("shop_id")]),
        "sale": Table(
            "sale",
            [
                id_field("sale_id"),
                id_field("shop_id", "shop", optional=True),
                text("code", 3),
                money_field("amount"),
            ],
            unique={"uq_code": ["code"]},
            checks={"ck_amount": "amount >= 0"},
        ),
    }
    sales = [
        (1, 1, "🙂🙂🙂", 5),
        (1, 9, "long", -1),
        (2, 9, " ", None),
        (3, None, "long", 10**9),
        (4, 1, None, 0),
    ]
    dfs_by_table = {
        "shop": create_dataframe(spark, "shop_id bigint", [[1], [None]]),
        "sale": create_dataframe(
            spark,
            "sale_id bigint, shop_id bigint, code string, amount decimal(20,2)",
            sales,
        ),
    }
    assert rows_of(audit_constraints(spark, tables, dfs_by_table.get)) == [
        ("sale", "CHECK", "ck_amount", 1),
        ("sale", "FOREIGN KEY", "fk_shop_id", 2),
        ("sale", "LENGTH", "len_code", 2),
        ("sale", "NOT NULL", "nn_amount", 1),
        ("sale", "NOT NULL", "nn_code", 2),
        ("sale", "NOT NULL", "nn_sale_id", 0),
        ("sale", "PRECISION", "prec_amount", 1),
        ("sale", "PRIMARY KEY", "pk_sale", 2),
        ("sale", "UNIQUE", "uq_code", 2),
        ("shop", "NOT NULL", "nn_shop_id", 1),
        ("shop", "PRIMARY KEY", "pk_shop", 0),
    ]


def test_rules_can_be_disabled_by_name(spark, empty):
    scorecard_df = check_rule_scorecard(spark, empty, switched_off=SCORECARD_RULES[1:])
    assert rows_of(scorecard_df) == [("ck_member_status", 0, 0, 0)]
    assert check_rule_scorecard(spark, empty, switched_off=SCORECARD_RULES).isEmpty()
    with pytest.raises(ValueError, match="no such check rule: ck_typo"):
        check_rule_scorecard(spark, empty, switched_off=["ck_typo"])


def test_warehouse_audit_matches_reference_sql(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(
        loads, "scratch_folder", lambda spark, label: f"{tmp_path}/{label}"
    )
    audit_df = loads.warehouse_constraint_audit(spark, awkward)
    for table_name in WAREHOUSE_TABLES:
        Warehouse(spark, tmp_path / "warehouse").read(table_name).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert_matches_sql(
        audit_df, tmp_path, build_constraint_audit_sql(WAREHOUSE_TABLES, str)
    )
    tables_with_violations = {
        row.table_name for row in audit_df.collect() if row.violations
    }
    assert tables_with_violations and not tables_with_violations & {
        "dim_date",
        "dim_member",
        "dim_menu_item",
        "fact_order_sales",
    }
