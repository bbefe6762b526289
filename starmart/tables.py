"""Table definitions: columns, defaults and constraints.

Parquet enforces none of these. A single definition provides the schema for readers, the casts and
defaults for writers, and the rules for the audits in :mod:`starmart.operators.constraints`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from starmart.functions.money import MONEY
from starmart.functions.sql import literal


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression; ``parent`` is the table a foreign key references."""

    name: str
    type: str
    optional: bool = False
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the id, and also the primary key unless ``composite_key`` is set.

    ``unique`` maps constraint names to columns, and ``checks`` maps them to SQL conditions.
    """

    name: str
    fields: Sequence[Field]
    composite_key: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def primary_key(self) -> list[str]:
        return list(self.composite_key or [self.id])

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to Spark type, in schema order."""
        return {column.name: column.type for column in self.fields}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def foreign_keys(self) -> list[Field]:
        return [column for column in self.fields if column.parent]

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]


def id_field(name: str, parent: str | None = None, optional: bool = False) -> Field:
    """Define an id or surrogate key column."""
    return Field(name, "bigint", optional, parent=parent)


def text(
    name: str,
    max_length: int | None = None,
    optional: bool = False,
    default: str | None = None,
) -> Field:
    """Define a string column of at most ``max_length`` characters."""
    return Field(
        name,
        "string",
        optional,
        max_length,
        None if default is None else literal(default),
    )


def flag_field(name: str, optional: bool = False, default: str = "N") -> Field:
    """Define a Y/N flag column."""
    return text(name, 1, optional, default)


def money_field(name: str, optional: bool = False, default: int | None = None) -> Field:
    """Define a monetary column with two decimal places."""
    return Field(
        name, MONEY, optional, default=None if default is None else literal(default)
    )


def date_field(name: str, optional: bool = False) -> Field:
    """Define a date column."""
    return Field(name, "date", optional)


def timestamp_field(name: str, optional: bool = False) -> Field:
    """Define a timestamp column without a time zone. If required, it defaults to the insert time."""
    return Field(
        name,
        "timestamp_ntz",
        optional,
        default=None if optional else "localtimestamp()",
    )
