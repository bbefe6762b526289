from __future__ import annotations

import random
from datetime import date, timedelta

from starmart.operators.history import join_as_of, build_versions_from_changes
from starmart.plans.dimensions import MEMBERS, backfill_history
from starmart.plans.star import Warehouse
from starmart.sources.extracts import Extracts
from tests.builders import create_dataframe, rows_of, write_tables

START_DATE = date(2025, 1, 1)
OPEN = date(9999, 12, 31)


def on(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def test_reverting_to_previous_value_creates_new_version(spark):
    rows = [
        (1, on(n), price)
        for n, price in [(0, None), (3, 5), (3, 5), (4, 6), (5, 5), (9, 5)]
    ]
    versions_df = build_versions_from_changes(
        create_dataframe(spark, "id bigint, day date, price int", rows),
        "id",
        "day",
        ["price"],
    )
    assert rows_of(
        versions_df,
        "version_no",
        "price",
        "effective_date",
        "expiry_date",
        "current_flag",
    ) == [
        (1, None, on(0), on(2), "N"),
        (2, 5, on(3), on(3), "N"),
        (3, 6, on(4), on(4), "N"),
        (4, 5, on(5), OPEN, "Y"),
    ]


def test_as_of_join_matches_linear_search_for_short_and_long_histories(
    spark, many_partitions
):
    rng = random.Random(3)
    start_days = {
        key: sorted(rng.sample(range(600), size))
        for key, size in enumerate([1, 2, 32, 33, 90, 600])
    }
    history = [
        (key, on(day), n)
        for key, days in start_days.items()
        for n, day in enumerate(days, 1)
    ]
    versions_df = build_versions_from_changes(
        create_dataframe(spark, "id bigint, day date, n int", history),
        "id",
        "day",
        ["n"],
    )
    events = [
        (key, day)
        for key in (*start_days, 99)
        for day in (-90_000, *range(-40, 640), 90_000)
    ]
    events_df = create_dataframe(
        spark, "id bigint, happened date", [(key, on(day)) for key, day in events]
    )

    def get_expected_version(key: int, day: int) -> int | None:
        return (
            max(1, sum(start <= day for start in start_days[key]))
            if key in start_days
            else None
        )

    actual = rows_of(
        join_as_of(events_df, versions_df, "id", "happened"), "id", "happened", "n"
    )
    assert actual == [
        (key, on(day), get_expected_version(key, day)) for key, day in events
    ]


def generate_member_status_changes(members: int, days: int) -> list[dict]:
    """Generate frequent member status changes around each registration date, including some invalid statuses."""
    rng = random.Random(5)
    return [
        {
            "member_id": member_id,
            "member_status": rng.choice(
                ["ACTIVE", "SUSPENDED", "DEACTIVATED", "PROBATION"]
            ),
            "registration_date": f"{on(member_id % (days + 2) - 3)} 08:00",
            "extract_date": on(day),
        }
        for member_id in range(members)
        for day in range(days)
        if rng.random() < 0.6
    ]


def test_backfill_matches_day_by_day_simulation(spark, tmp_path):
    accounts = generate_member_status_changes(members=300, days=14)
    latest_by_member, expected_versions = {}, {}
    for run_date in map(on, range(30)):
        latest_by_member |= {
            row["member_id"]: row for row in accounts if row["extract_date"] == run_date
        }
        for member_id, row in latest_by_member.items():
            if (status := row["member_status"]) != "PROBATION":
                history = expected_versions.setdefault(
                    member_id,
                    [(date.fromisoformat(row["registration_date"][:10]), status)],
                )
                if (
                    status != history[-1][1]
                    and run_date - timedelta(days=1) > history[-1][0]
                ):
                    history.append((run_date, status))

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    backfill_history(
        Extracts(spark, write_tables(tmp_path, member_account=accounts)),
        warehouse,
        MEMBERS,
    )
    actual = rows_of(
        warehouse.read(MEMBERS.table), "member_id", "effective_date", "member_status"
    )
    assert actual == sorted(
        (member_id, *version)
        for member_id, history in expected_versions.items()
        for version in history
    )


def test_backfill_matches_nightly_syncs(spark, tmp_path):
    source = write_tables(
        tmp_path, member_account=generate_member_status_changes(members=80, days=3)
    )
    nightly = Warehouse(spark, tmp_path / "nightly")
    backfilled = Warehouse(spark, tmp_path / "rebuilt")
    for run_date in map(on, range(4)):
        MEMBERS.sync(Extracts(spark, source, run_date), nightly, run_date)
    backfill_history(Extracts(spark, source), backfilled, MEMBERS)
    compare_columns = "* EXCEPT (member_key)"
    assert rows_of(backfilled.read(MEMBERS.table), compare_columns) == rows_of(
        nightly.read(MEMBERS.table), compare_columns
    )
