"""Spec-driven conversion of all-text raw rows into typed silver rows.

``conversions`` turns a ``TableSpec`` into one Column per silver column plus the
per-row evidence of a type or width violation; ``classify`` attaches the
reasons a row breaks its table's row-level constraints as an array column.
Every expression is a built-in Spark function, so the projection is a single
code-generated pass over the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.functions import blank_to_null, char_length, parse_dayfirst_date, parse_int, parse_locale_decimal
from viaduct.spec import CLEAN, COPY, DATE, DECIMAL, INT, PARSED_KINDS, TEXT_KINDS, TableSpec

REASONS = "reasons"
SILVER_PREFIX = "silver__"


class Conversion(NamedTuple):
    name: str
    value: Column
    type_error: Column | None
    width_error: Column | None
    blank: Column | None = None


# Derives further silver columns from the converted ones, given by name.
Derive = Callable[[dict[str, Column]], list[Conversion]]

_BLANK_PREFIX = "blank__"


def _or_all(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def conversions(spec: TableSpec) -> list[Conversion]:
    """One Conversion per carried column, in raw order, as expressions over the raw columns."""
    out = []
    for col in spec.kept:
        src = F.col(col.name)
        if col.kind in (COPY, CLEAN):
            value = src if col.kind == COPY else blank_to_null(src)
            out.append(Conversion(col.name, value, None, char_length(value) > F.lit(col.width)))
        elif col.kind == DECIMAL:
            p = parse_locale_decimal(src)
            out.append(Conversion(col.name, p.value, ~p.valid, None, p.blank))
        elif col.kind == DATE:
            p = parse_dayfirst_date(src)
            out.append(Conversion(col.name, p.value, ~p.valid, None, p.blank))
        elif col.kind == INT:
            p = parse_int(src)
            # A blank integer is missing, not malformed; not-null rules catch it.
            out.append(Conversion(col.name, p.value, ~p.blank & p.value.isNull(), None, p.blank))
        else:
            raise ValueError(f"unknown conversion {col.kind!r} for {col.name}")
    return out


def silver_frame(raw: DataFrame, spec: TableSpec, derive: Derive | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then the silver columns (invalid values as NULL), without ids.

    Conversions run in one projection and derived columns in the next, so each
    value is parsed once however many derived columns read it.
    """
    convs = conversions(spec)
    parsed = raw.select(*[F.col(k) for k in keep], *[c.value.alias(c.name) for c in convs])
    if derive is None:
        return parsed
    derived = derive({c.name: F.col(c.name) for c in convs})
    return parsed.select("*", *[d.value.alias(d.name) for d in derived])


def silver_names(spec: TableSpec) -> list[str]:
    return [c.name for c in spec.kept] + list(spec.derived)


def classify(
    raw: DataFrame,
    spec: TableSpec,
    derive: Derive | None = None,
    extra_reasons: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """Raw columns, prefixed silver columns (except copied ones) and a ``reasons`` array.

    Row-level reasons: ``type`` (non-blank value fails to convert, or a derived
    value overflows), ``width`` (carried text longer than its width after
    cleaning), ``not_null`` and ``check`` (enforced ``>= 0``), followed by
    ``extra_reasons`` evaluated on the same row (raw and prefixed silver columns
    are both visible to them).

    Three projections: parse every value once, derive from the parsed values,
    then test the parsed values. Spark keeps them apart rather than inlining a
    parse into every test that reads it, so generated code stays small.
    """
    convs = conversions(spec)
    p = SILVER_PREFIX
    copied = _copied(spec)
    parsed = raw.select(
        *[F.col(c) for c in raw.columns],
        *[c.value.alias(p + c.name) for c in convs if c.name not in copied],
        *[c.blank.alias(_BLANK_PREFIX + c.name) for c in convs if c.blank is not None],
    )

    def v(name: str) -> Column:
        # A copied column is its raw column; it is not stored twice.
        return F.col(name) if name in copied else F.col(p + name)

    derived = derive({c.name: v(c.name) for c in convs}) if derive else []
    if derived:
        parsed = parsed.select("*", *[d.value.alias(p + d.name) for d in derived])

    type_errors = [
        (~F.col(_BLANK_PREFIX + c.name) & v(c.name).isNull()) for c in convs if c.blank is not None
    ] + [d.type_error for d in derived if d.type_error is not None]
    width = {c.name: c for c in spec.kept if c.kind in TEXT_KINDS}
    width_errors = [char_length(v(n)) > F.lit(c.width) for n, c in width.items()]
    reasons: list[tuple[str, Column]] = []
    if type_errors:
        reasons.append(("type", _or_all(type_errors)))
    if width_errors:
        reasons.append(("width", _or_all(width_errors)))
    if spec.not_null:
        reasons.append(("not_null", _or_all([v(n).isNull() for n in spec.not_null])))
    if spec.non_negative:
        reasons.append(("check", _or_all([v(n) < F.lit(0) for n in spec.non_negative])))
    reasons += list(extra_reasons)
    # concat of one-element-or-empty arrays, not array_compact: that one is a
    # lambda filter, which Spark evaluates without code generation.
    none = F.array().cast("array<string>")
    hits = [F.when(F.coalesce(pred, F.lit(False)), F.array(F.lit(name))).otherwise(none) for name, pred in reasons]
    flagged = parsed.select("*", (F.concat(*hits) if hits else none).alias(REASONS))
    return flagged.drop(*[_BLANK_PREFIX + c.name for c in convs if c.blank is not None])


def reason_names(spec: TableSpec, extra: Sequence[str] = ()) -> list[str]:
    """The reasons ``classify`` can report for this spec, in report order."""
    names = []
    if any(c.kind in PARSED_KINDS for c in spec.kept) or spec.derived:
        names.append("type")
    if any(c.kind in TEXT_KINDS for c in spec.kept):
        names.append("width")
    if spec.not_null:
        names.append("not_null")
    if spec.non_negative:
        names.append("check")
    return names + list(extra)


def silver_from_classified(classified: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then the silver table's, in spec order, from a ``classify`` result."""
    names = silver_names(spec)
    cols = []
    if spec.id_column:
        if spec.id_generated:
            cols.append(F.col(spec.id_column).cast("int").alias(spec.id_column))
        else:
            cols.append(F.lit(None).cast("int").alias(spec.id_column))
    copied = _copied(spec)
    cols += [F.col(n if n in copied else SILVER_PREFIX + n).alias(n) for n in names]
    return classified.select(*keep, *cols)


def _copied(spec: TableSpec) -> set[str]:
    return {c.name for c in spec.kept if c.kind == COPY}
