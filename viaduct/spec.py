"""Declarative table specs: raw text columns, their silver conversion and constraints.

A ``TableSpec`` is all the engine needs to know about a source table; operators
take a spec and stay independent of any particular data model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# How a raw text column is carried into silver.
COPY = "copy"        # unchanged: not trimmed, '' stays ''
CLEAN = "clean"      # trimmed; '' becomes NULL
DECIMAL = "decimal"  # comma-decimal money text -> decimal(10,2)
DATE = "date"        # day-first text -> date
INT = "int"          # integer text -> int
DROP = "drop"        # not carried into silver

TEXT_KINDS = (COPY, CLEAN)
PARSED_KINDS = (DECIMAL, DATE, INT)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    width: int
    kind: str


@dataclass(frozen=True)
class TableSpec:
    """One source table and its silver form.

    ``id_column`` is prepended to silver: generated 1..N when ``id_generated``,
    otherwise always NULL. ``not_null`` names silver columns that must be
    present, ``non_negative`` the enforced ``>= 0`` checks and
    ``documented_non_negative`` checks that are reported but reject nothing.
    """

    raw_name: str
    silver_name: str
    entity: str
    member: str
    columns: tuple[ColumnSpec, ...]
    id_column: str | None = None
    id_generated: bool = False
    primary_key: str | None = None
    parent_key: str | None = None
    not_null: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    documented_non_negative: tuple[str, ...] = ()
    documented_unique: tuple[str, ...] = ()
    derived: tuple[str, ...] = field(default=())

    @property
    def raw_columns(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def kept(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.kind != DROP]

    @property
    def silver_columns(self) -> list[str]:
        head = [self.id_column] if self.id_column else []
        return head + [c.name for c in self.kept] + list(self.derived)

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)
