"""Parent/child joins on one or more key columns.

Keys compare byte for byte. A child key may be extremely hot (one parent owning
a large share of all children). ``salted_join`` handles that explicitly: one
aggregate over the child's key columns finds every key with at least
``hot_rows`` rows. There is at most one such key per ``hot_rows`` child rows, so
their list is small enough to broadcast. Hot child rows get a salt from their
content, one salt per ``hot_rows`` rows of their key, the matching parent rows
are replicated once per salt, and the shuffle join runs on (key, salt). Cold
keys keep salt 0 and join as usual. On top of that, AQE still splits any
partition that turns out skewed at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000
#: A table of keys with at most so many rows is copied to every executor, so that the rows that look up in it stay in place.
COPIED_KEYS = 2_000_000
_SALT, _SALTS = "_salt", "_salts"
_CONTENT = "_content"


def _names(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(child: DataFrame, key: str | Sequence[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys carried by at least ``hot_rows`` child rows, and how many salts spread them (partial counts map-side)."""
    keys = _names(key)
    counts = child.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= hot_rows).select(*keys, F.ceil(F.col("_n") / hot_rows).cast("int").alias(_SALTS))


def salted_join(child: DataFrame, parent: DataFrame, key: str | Sequence[str], how: str = "inner", *, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``child.join(parent, key, how)`` for ``how`` in inner/left/left_anti, with hot keys salted.

    Result rows and multiplicities equal the plain join; only the work layout
    changes. The salt of a hot child row is a hash of its content, so a task that
    runs again places its rows as before.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"salted_join supports inner, left and left_anti joins, not {how!r}")
    keys = _names(key)
    hot = F.broadcast(hot_keys(child, keys, hot_rows))
    content = F.xxhash64(*[F.col(c) for c in child.columns])
    salts = F.coalesce(F.col(_SALTS), F.lit(1))
    salted_child = child.withColumn(_SALT, content).join(hot, keys, "left").withColumn(_SALT, F.pmod(_SALT, salts)).drop(_SALTS)
    replicated_parent = parent.join(hot, keys, "left").withColumn(_SALT, F.explode(F.sequence(F.lit(0), salts - 1).cast("array<bigint>"))).drop(_SALTS)
    return salted_child.join(replicated_parent, [*keys, _SALT], how).drop(_SALT)


def lookup_join(rows: DataFrame, known: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``rows.join(known, key, "left")`` for a ``known`` that is cheap to read and usually much shorter than ``rows``.

    Wide rows are shuffled only if ``known`` is too long to be copied.
    """
    keys = _names(key)
    if known.count() <= COPIED_KEYS:
        return rows.join(F.broadcast(known), keys, "left")
    return salted_join(rows, known, keys, "left")


def repeated_contents(df: DataFrame) -> DataFrame:
    """Hashes of the content that several rows of ``df`` have, once each: all repeated rows, and hardly any others."""
    return df.groupBy(F.xxhash64(*df.columns).alias(_CONTENT)).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(_CONTENT)


def distinct_rows(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """``df.distinct()``, where ``repeated`` holds the stored ``repeated_contents`` of ``df``.

    Only rows that may have copies are shuffled, unless these are very many.
    """
    if repeated.count() > COPIED_KEYS:
        return df.distinct()
    hashed = df.withColumn(_CONTENT, F.xxhash64(*df.columns))
    single = hashed.join(F.broadcast(repeated), _CONTENT, "left_anti")
    copied = hashed.join(F.broadcast(repeated), _CONTENT, "left_semi")
    return single.unionByName(copied.distinct()).select(*df.columns)


def join_parent_child(parent: DataFrame, child: DataFrame, key: str, **salting) -> DataFrame:
    """Parent rows paired with each child row of equal key (inner); repeated rows multiply."""
    joined = salted_join(child, parent, key, "inner", **salting)
    return joined.select(key, *[c for c in parent.columns if c != key], *[c for c in child.columns if c != key])


def _parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key).where(F.col(key).isNotNull()).distinct()


def orphans(child: DataFrame, parent: DataFrame, key: str, null_is_orphan: bool = True, **salting) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys count as unmatched by default."""
    unmatched = salted_join(child, _parent_keys(parent, key), key, "left_anti", **salting).select(*child.columns)
    return unmatched if null_is_orphan else unmatched.where(F.col(key).isNotNull())


def orphans_per_key(child: DataFrame, parent_keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """The keys of orphans with ``n``, their number; ``parent_keys`` holds each key at most once.

    Children are counted first, so a hot key is one row in the join. An outer join keeps it that way: Spark would
    move an anti join in front of the count.
    """
    keys = _names(key)
    per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    matched = per_key.join(parent_keys.select(*keys, F.lit(True).alias("_matched")), keys, "left")
    return matched.where(F.col("_matched").isNull()).drop("_matched")


def count_orphans(child: DataFrame, parent: DataFrame, key: str, null_is_orphan: bool = True) -> DataFrame:
    """One row with ``rows``, the number of orphans."""
    unmatched = orphans_per_key(child, _parent_keys(parent, key), key)
    if not null_is_orphan:
        unmatched = unmatched.where(F.col(key).isNotNull())
    return unmatched.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))


def has_parent_flag(child: DataFrame, parent_keys: DataFrame, key: str | Sequence[str], flag: str = "_has_parent", **salting) -> DataFrame:
    """Child rows plus a boolean ``flag``: true when the key occurs among ``parent_keys``.

    ``parent_keys`` must hold each key at most once; it keeps child rows
    un-multiplied through a left outer join (salted for hot keys).
    """
    marked = parent_keys.select(*_names(key)).withColumn(flag, F.lit(True))
    joined = salted_join(child, marked, key, "left", **salting)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
