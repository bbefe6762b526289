"""DuckDB SQL for the expected dimensions after one and two syncs, and for their audit rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from starmart.plans.schedule import FIRST_RUN_DATE, SECOND_RUN_DATE
from starmart.sources.extracts_sql import latest, trim_to_null


def judged_members(rows: str) -> str:
    """Return SQL that cleans and validates member rows, with any validation error in ``fault``."""
    return f"""(
    SELECT *, CASE
        WHEN full_name IS NULL THEN 'NULL full_name' WHEN email IS NULL THEN 'NULL email'
        WHEN member_type IS NULL THEN 'NULL member_type' WHEN member_status IS NULL THEN 'NULL member_status'
        WHEN member_status NOT IN ('ACTIVE', 'SUSPENDED', 'DEACTIVATED') THEN 'Invalid member_status: ' || member_status
        WHEN length(full_name) > 100 OR length(email) > 120 THEN 'VALUE_TOO_LONG'
        WHEN member_type NOT IN ('NORMAL', 'VIP') THEN 'CK_CUST_TYPE'
        WHEN NOT regexp_matches(email, '@.*[.]', 's') THEN 'CK_CUST_EMAIL' END AS fault,
        [full_name, email, member_type, member_status] AS attributes
    FROM (
        SELECT member_id AS id, {trim_to_null("full_name")} AS full_name, lower({trim_to_null("email")}) AS email,
            {trim_to_null("member_type")} AS member_type, upper({trim_to_null("member_status")}) AS member_status,
            registration_date::DATE AS first_day, extract_date
        FROM {rows}))"""


def judged_items(rows: str) -> str:
    """Return SQL that cleans, filters and validates menu item rows, with any validation error in ``fault``."""
    return f"""(
    SELECT *, CASE
        WHEN item_category IS NULL THEN 'NULL item_category'
        WHEN length(item_name) > 150 OR length(item_category) > 80 THEN 'VALUE_TOO_LONG'
        WHEN coalesce(item_type, '') NOT IN ('FOOD', 'DRINK') THEN 'CK_ITEM_TYPE'
        WHEN coalesce(budget_meal, '') NOT IN ('Y', 'N') THEN 'CK_ITEM_BUDGET'
        WHEN coalesce(super_deal, '') NOT IN ('Y', 'N') THEN 'CK_ITEM_DEAL' END AS fault,
        [item_name, item_category, item_type, budget_meal, super_deal] AS attributes
    FROM (
        SELECT item_id AS id, {trim_to_null("item_name")} AS item_name, {trim_to_null("category_name")} AS item_category,
            {trim_to_null("item_type")} AS item_type, upper({trim_to_null("budget_meal_flag")}) AS budget_meal,
            upper({trim_to_null("super_deal_flag")}) AS super_deal, DATE '2000-01-01' AS first_day, extract_date
        FROM {rows} WHERE category_name IS NOT NULL)
    WHERE item_name IS NOT NULL)"""


def members(run_day: date) -> str:
    return judged_members(latest("member_account", run_day))


def items(run_day: date) -> str:
    return judged_items(latest("menu_item", run_day))


def restaurants(run_day: date) -> str:
    return f"""(
    SELECT restaurant_id AS id, {trim_to_null("restaurant_name")} AS restaurant_name, {trim_to_null("category_name")} AS category,
        upper({trim_to_null("halal_status")}) AS halal_status, rating_avg AS rating,
            {trim_to_null("location_area")} AS location_area
    FROM {latest("restaurant", run_day)}
    WHERE category_name IS NOT NULL AND rating_avg BETWEEN 0 AND 5 AND trim(restaurant_name, ' ') <> '')"""


def vouchers(run_day: date) -> str:
    return f"""(
    SELECT * FROM (
        SELECT voucher_id AS id, {trim_to_null("voucher_code")} AS voucher_code,
            upper({trim_to_null("voucher_type")}) AS voucher_type,
            coalesce(discount_amount, 0.00) AS discount_amount, coalesce(min_order_amount, 0.00) AS minimum_order
        FROM {latest("voucher", run_day)})
    WHERE id <> -1 AND voucher_code IS NOT NULL AND discount_amount >= 0 AND minimum_order >= 0)"""


def companies(run_day: date) -> str:
    return f"""(
    SELECT * FROM (
        SELECT delivery_company_id AS id, {trim_to_null("company_name")} AS company_name,
            coalesce(base_fee, 0.00) AS base_fee,
            upper({trim_to_null("service_status")}) AS service_status
        FROM {latest("delivery_company", run_day)})
    WHERE id <> -1 AND company_name IS NOT NULL AND base_fee >= 0)"""


def payments(run_day: date) -> str:
    return f"""(
    SELECT payment_id AS id, upper({trim_to_null("payment_method")}) AS payment_method,
        upper({trim_to_null("payment_status")}) AS payment_status
    FROM {latest("payment", run_day)} WHERE trim(payment_method, ' ') <> '')"""


def _scd1_merge_sql(
    staging_sql: Callable[[date], str], name: str, first_key: int
) -> str:
    return f"""
    WITH run1 AS {staging_sql(FIRST_RUN_DATE)}, run2 AS {staging_sql(SECOND_RUN_DATE)}, written AS (FROM run2 EXCEPT FROM run1),
    stored AS (
        SELECT *, if(id IN (SELECT id FROM run1), 'UPDATED', 'INSERTED') AS action FROM written
        UNION ALL
        SELECT *, 'UNCHANGED' FROM run1 ANTI JOIN written USING (id))
    SELECT id AS {name}_id, {first_key - 1} + row_number() OVER (ORDER BY action = 'INSERTED', id) AS {name}_key,
        * EXCLUDE (id)
    FROM stored"""


SCD1_RESTAURANT_MERGE = _scd1_merge_sql(restaurants, "restaurant", 1000)
SCD1_PAYMENT_MERGE = _scd1_merge_sql(payments, "payment", 10000)
SCD1_VOUCHER_MERGE = f"""{_scd1_merge_sql(vouchers, "voucher", 10000)}
UNION ALL SELECT -1, -1, 'NO_VOUCHER', 'FIXED', 0.00, 0.00, 'UNCHANGED'"""
SCD1_DELIVERY_COMPANY_MERGE = f"""{_scd1_merge_sql(companies, "delivery_company", 10000)}
UNION ALL SELECT -1, -1, 'N/A - Pickup Order', 0.00, 'ACTIVE', 'UNCHANGED'"""


def sync_decisions_sql(validated_sql: Callable[[date], str]) -> str:
    """Return SQL for every input row of both runs, with its ``fault`` or its new version's ``effective_date``."""
    return f"""(
    WITH run1 AS {validated_sql(FIRST_RUN_DATE)}, run2 AS (
        SELECT n.*, o.id IS NULL AS is_new, n.fault IS NULL AND n.attributes <> o.attributes AS differs,
            DATE '{SECOND_RUN_DATE}' - 1 > o.first_day AS can_expire
        FROM {validated_sql(SECOND_RUN_DATE)} n LEFT JOIN run1 o ON o.id = n.id AND o.fault IS NULL)
    SELECT *, DATE '{FIRST_RUN_DATE}' AS run_date, true AS is_new, if(fault IS NULL, first_day, NULL) AS effective_date
        FROM run1
    UNION ALL BY NAME
    SELECT * REPLACE (if(differs AND NOT can_expire, 'CK_CUST_DATES', fault) AS fault), DATE '{SECOND_RUN_DATE}' AS run_date,
        CASE WHEN fault IS NULL AND is_new THEN first_day
            WHEN differs AND can_expire THEN run_date END AS effective_date
    FROM run2)"""


def validity_columns_sql(key: str = "id") -> str:
    """Return SQL that derives each SCD2 version's expiry date and current flag from the next ``effective_date``."""
    next_effective_date = (
        f"lead(effective_date) OVER (PARTITION BY {key} ORDER BY effective_date)"
    )
    return f"""coalesce({next_effective_date} - 1, DATE '9999-12-31') AS expiry_date,
        if({next_effective_date} IS NULL, 'Y', 'N') AS current_flag"""


MEMBER_ATTRIBUTES = "full_name, email, member_type, member_status"
ITEM_ATTRIBUTES = "item_name, item_category, item_type, budget_meal, super_deal"


def _scd2_sync_sql(
    validated_sql: Callable[[date], str], name: str, attributes: str
) -> str:
    return f"""
    SELECT id AS {name}_id, effective_date, 9999 + row_number() OVER (ORDER BY run_date, is_new DESC, id) AS {name}_key,
        {attributes}, {validity_columns_sql()}
    FROM {sync_decisions_sql(validated_sql)} WHERE effective_date IS NOT NULL"""


SCD2_MEMBER_SYNC = _scd2_sync_sql(members, "member", MEMBER_ATTRIBUTES)
SCD2_MENU_ITEM_SYNC = _scd2_sync_sql(items, "item", ITEM_ATTRIBUTES)

VALIDATION_RULE = """CASE WHEN fault LIKE 'NULL %' THEN 'NULL_REQUIRED_FIELD'
    WHEN fault LIKE 'Invalid %' THEN 'INVALID_STATUS_VALUE' ELSE 'DB_CONSTRAINT_ERROR' END"""

MEMBER_REJECTS = f"""
SELECT run_date, 'member_id=' || id AS source_row_ref, {VALIDATION_RULE} AS validation_rule, fault AS reject_reason,
    printf('id=%d|name=%s|email=%s%s|status=%s', id, ifnull(full_name, 'NULL'), ifnull(email, 'NULL'),
        if(validation_rule = 'DB_CONSTRAINT_ERROR', '', '|type=' || ifnull(member_type, 'NULL')),
        ifnull(member_status, 'NULL')) AS raw_snapshot
FROM {sync_decisions_sql(members)} WHERE fault IS NOT NULL"""

MENU_ITEM_REJECTS = f"""
SELECT run_date, 'item_id=' || id AS source_row_ref, {VALIDATION_RULE} AS validation_rule, fault AS reject_reason,
    printf('id=%d|name=%s|cat=%s%s', id, item_name, ifnull(item_category, 'NULL'),
        if(validation_rule = 'DB_CONSTRAINT_ERROR', '', '|type=' || ifnull(item_type, 'NULL'))) AS raw_snapshot
FROM {sync_decisions_sql(items)} WHERE fault IS NOT NULL"""

_BATCHES = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, '{name}' AS source_name, DATE '{run_day}' AS run_date, count(*) AS row_count,
        {"0" if run_no == 3 else "count(effective_date)"} AS valid_count, count(fault) AS rejected_count
    FROM {sync_decisions_sql(validated_sql)} WHERE run_date = DATE '{run_day}'"""
    for run_no, run_day in enumerate(
        (FIRST_RUN_DATE, SECOND_RUN_DATE, SECOND_RUN_DATE), 1
    )
    for name, validated_sql in (("MEMBER", members), ("MENU_ITEM", items))
)

BATCH_AUDIT = f"""
SELECT run_no, source_name, row_number() OVER (ORDER BY run_no, source_name) AS batch_id, run_date,
    'PROCESSED' AS batch_status, row_count, valid_count, rejected_count,
    (sum(valid_count) OVER same_day)::BIGINT AS day_valid, (sum(rejected_count) OVER same_day)::BIGINT AS day_rejected
FROM ({_BATCHES}) WINDOW same_day AS (PARTITION BY source_name, run_date)"""

FAILED_BATCH_AUDIT = f"""
SELECT attempt AS run_no, source_name, row_number() OVER (ORDER BY attempt, source_name) AS batch_id,
    if(ends, 'PROCESSED', 'FAILED') AS batch_status, run_date AS loaded_date,
    if(ends, run_date, NULL) AS processed_date, row_count, if(ends, valid_count, 0) AS valid_count,
    if(ends, rejected_count, 0) AS rejected_count, if(ends, rejected_count, 0) AS logged_rejects
FROM ({_BATCHES}) JOIN (VALUES (1, 1, true), (2, 2, false), (2, 3, true)) t(run_no, attempt, ends) USING (run_no)"""

_STAGED_COLUMNS = "* EXCLUDE (first_day, extract_date, fault, attributes)"
_REGISTRATIONS = f"(SELECT member_id AS id, registration_date FROM {latest('member_account', FIRST_RUN_DATE)})"
_PAYMENT_ORDER_IDS = (
    f"(SELECT payment_id AS id, order_id FROM {latest('payment', FIRST_RUN_DATE)})"
)
_VIEWS = {
    "member": f"(SELECT {_STAGED_COLUMNS} FROM {members(FIRST_RUN_DATE)}) JOIN {_REGISTRATIONS} USING (id)",
    "menu_item": f"(SELECT {_STAGED_COLUMNS} FROM {items(FIRST_RUN_DATE)})",
    "restaurant": restaurants(FIRST_RUN_DATE),
    "voucher": vouchers(FIRST_RUN_DATE),
    "delivery_company": companies(FIRST_RUN_DATE),
    "payment": f"{_PAYMENT_ORDER_IDS} JOIN {payments(FIRST_RUN_DATE)} USING (id)",
}

STAGE_DIMENSIONS = " UNION ALL BY NAME ".join(
    f"SELECT 'vw_stg_{name}' AS view_name, id AS row_id, * EXCLUDE (id) FROM {rows}"
    for name, rows in _VIEWS.items()
)

_PERIOD_BOUNDS = ", ".join(
    f"""date_trunc('{period}', d)::DATE AS {period}_start_date,
    (date_trunc('{period}', d) + INTERVAL 1 {period})::DATE - 1 AS {period}_end_date"""
    for period in ("week", "month", "quarter")
)

CALENDAR_DIMENSION = f"""
WITH days AS (
    SELECT unnest(generate_series(DATE '2016-01-01',
        make_date(least(greatest(year(max(order_datetime)), 2026), 2100), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM {latest("customer_order")})
SELECT d AS full_date, row_number() OVER (ORDER BY d) AS date_key, day(d)::INT AS day_number, dayname(d) AS day_name,
    month(d)::INT AS month_number, monthname(d) AS month_name, quarter(d)::INT AS quarter_number,
    year(d)::INT AS year_number, week(d)::INT AS week_number, if(isodow(d) > 5, 'Y', 'N') AS is_weekend,
    'N' AS is_holiday, NULL::VARCHAR AS holiday_name,
    {_PERIOD_BOUNDS},
    {", ".join(f"if({p}(d) <> {p}(d + 1), 'Y', 'N') AS is_end_of_{p}" for p in ("month", "quarter", "year"))}
FROM days"""


def successive_versions_sql(validated_rows: str) -> str:
    """Return SQL for the SCD2 versions of valid rows, each eligible from its extract date through ``last_day``."""
    return f"""(
    WITH RECURSIVE offers AS MATERIALIZED (SELECT * FROM {validated_rows} WHERE fault IS NULL),
    versions AS (
        (SELECT *, first_day AS effective_date FROM offers
            QUALIFY extract_date = min(extract_date) OVER (PARTITION BY id))
        UNION ALL
        (SELECT o.*, greatest(o.extract_date, v.effective_date + 2)
        FROM versions v JOIN offers o
            ON o.id = v.id AND o.extract_date > v.extract_date AND o.last_day >= v.effective_date + 2
        WHERE o.attributes <> v.attributes
        QUALIFY o.extract_date = min(o.extract_date) OVER (PARTITION BY o.id)))
    FROM versions)"""


def nightly_versions_sql(
    validate: Callable[[str], str], table: str, key: str, end_date: date = date.max
) -> str:
    """Return SQL for the SCD2 versions produced by daily syncs up to and including ``end_date``."""
    rows = f"(SELECT DISTINCT * FROM {table} WHERE extract_date <= DATE '{end_date}')"
    return successive_versions_sql(
        f"""(
    SELECT * FROM {validate(rows)} JOIN (
        SELECT id, extract_date,
            coalesce(lead(extract_date) OVER (PARTITION BY id ORDER BY extract_date) - 1, DATE '{end_date}') AS last_day
        FROM (SELECT DISTINCT {key} AS id, extract_date FROM {rows})) USING (id, extract_date))"""
    )


_VERSION_NO = (
    "row_number() OVER (PARTITION BY id ORDER BY effective_date)::INT AS version_no"
)

MEMBER_HISTORY_BACKFILL = f"""
SELECT id AS member_id, {_VERSION_NO}, {MEMBER_ATTRIBUTES}, effective_date, {validity_columns_sql()}
FROM {nightly_versions_sql(judged_members, "member_account", "member_id")}"""

_CHANGED_ATTRIBUTES = ", ".join(
    f"if({name} <> lag({name}) OVER (PARTITION BY id ORDER BY effective_date), '{name}', NULL)"
    for name in ITEM_ATTRIBUTES.split(", ")
)

MENU_ITEM_CHANGE_LOG = f"""
SELECT * EXCLUDE (current_flag) FROM (
    SELECT id AS item_id, {_VERSION_NO}, effective_date, {validity_columns_sql()},
        nullif(concat_ws(',', {_CHANGED_ATTRIBUTES}), '') AS changed_columns
    FROM {nightly_versions_sql(judged_items, "menu_item", "item_id")})"""

ASSIGN_SURROGATE_KEYS = f"""
SELECT payment_id, 9999 + row_number() OVER (ORDER BY load_no, payment_id) AS payment_key, load_no
FROM (SELECT payment_id, if(min(extract_date) <= DATE '{FIRST_RUN_DATE}', 1, 2) AS load_no
    FROM payment GROUP BY payment_id)"""
