"""DuckDB SQL implementation of the constraint audit, with one simple query per constraint."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from starmart.tables import Table


def _violation_count_queries(
    table: Table, tables: Mapping[str, Table], resolve_relation: Callable[[str], str]
) -> Iterator[tuple[str, str, str]]:
    relation = resolve_relation(table.name)
    for column in table.fields:
        name = column.name
        if not column.optional:
            blank_check = (
                f" OR trim({name}, ' ') = ''" if column.type == "string" else ""
            )
            yield "NOT NULL", f"nn_{name}", f"{relation} WHERE {name} IS NULL{blank_check}"
        if column.max_length:
            yield "LENGTH", f"len_{name}", f"{relation} WHERE length({name}) > {column.max_length}"
        if column.type.startswith("decimal"):
            yield "PRECISION", f"prec_{name}", f"{relation} WHERE try_cast({name} AS {column.type}) IS DISTINCT FROM {name}"
        if column.parent:
            parent_ids_sql = f"SELECT {tables[column.parent].id} FROM {resolve_relation(column.parent)}"
            yield "FOREIGN KEY", f"fk_{name}", f"{relation} WHERE {name} IS NOT NULL AND {name} NOT IN ({parent_ids_sql})"
    for name, rule in table.checks.items():
        yield "CHECK", name, f"{relation} WHERE NOT ({rule})"
    key_constraints = [
        ("PRIMARY KEY", f"pk_{table.name}", table.primary_key),
        *(("UNIQUE", *key) for key in table.unique.items()),
    ]
    for constraint_type, name, key in key_constraints:
        any_not_null = " OR ".join(f"{column} IS NOT NULL" for column in key)
        is_duplicate = f"count(*) OVER (PARTITION BY {', '.join(key)}) > 1"
        yield constraint_type, name, f"(SELECT 1 FROM {relation} WHERE {any_not_null} QUALIFY {is_duplicate})"


def build_constraint_audit_sql(
    tables: Mapping[str, Table], resolve_relation: Callable[[str], str]
) -> str:
    """Build a query that counts violations per constraint. ``resolve_relation`` maps a table name to its SQL."""
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{constraint_type}' AS constraint_type, '{name}' AS constraint_name,
            count(*) AS violations FROM {violations_sql}"""
        for table in tables.values()
        for constraint_type, name, violations_sql in _violation_count_queries(
            table, tables, resolve_relation
        )
    )
