"""Queries without reference SQL, checked against brute force over the same tables."""

import bisect
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from differential import duckdb_rows

from viaduct.travel import queries as q
from viaduct.travel import reference_sql as sql
from viaduct.travel.model import ALL, TICKETS


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s.lower()) if not unicodedata.combining(c))


def _table(folder, name):
    t = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pydict()
    return list(zip(*t.values())), list(t)


def test_approx_quantiles_within_rank_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _, trips = duckdb_rows(folder, sql._with("SELECT agency, total_cost FROM acc_trips"))
    costs = defaultdict(list)
    for agency, cost in trips:
        if cost is not None:
            costs[_fold(agency)].append(cost)
    for r in q.approx_trip_cost_quantiles(spark, folder).collect():
        values = sorted(costs[_fold(r.agency)])
        n = len(values)
        assert r.trips == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert lo < hi, "quantile must be a value of the group"
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_destinations_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _, joined = duckdb_rows(folder, sql._with(
        "SELECT t.agency, l.to_city || '/' || l.to_state FROM acc_legs l JOIN acc_trips t ON l.trip_id = t.trip_id"))
    legs, dests = Counter(), defaultdict(set)
    for agency, label in joined:
        legs[_fold(agency)] += 1
        if label is not None:
            dests[_fold(agency)].add(_fold(label))
    got = q.approx_distinct_destinations_by_agency(spark, folder).collect()
    assert len(got) == len(legs)
    for r in got:
        exact = len(dests[_fold(r.agency)])
        assert r.legs == legs[_fold(r.agency)]
        assert abs(r.destinations - exact) <= 0.05 * exact and r.destinations <= r.legs


def _parses(kind, text):
    t = text.strip(" ")
    if kind == "decimal":
        n = t.replace(".", "").replace(",", ".")
        if not re.fullmatch(r"-?[0-9]*\.?[0-9]*", n) or not re.search(r"[0-9]", n):
            return False
        from decimal import ROUND_HALF_UP, Decimal

        return abs(Decimal(n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) < Decimal("100000000")
    if kind == "date":
        import datetime as dt

        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        if not m:
            return False
        try:
            dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
            return True
        except ValueError:
            return False
    if kind == "int":
        return bool(re.fullmatch(r"-?[0-9]+", t)) and -(2**31) <= int(t) < 2**31
    raise ValueError(kind)


def test_column_type_report_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {(r.table_name, r.column_name): (r.width, r.too_long, r.unparseable)
           for r in q.check_column_type(spark, folder).collect()}
    assert len(got) == 65
    for spec in ALL:
        rows, cols = _table(folder, spec.raw_name)
        for i, col in enumerate(spec.columns):
            values = [r[i] for r in rows]
            too_long = sum(1 for v in values if v is not None and len(v) > col.width)
            bad = None
            if col.kind in ("decimal", "date", "int"):
                bad = sum(1 for v in values if v is not None and v.strip(" ") != "" and not _parses(col.kind, v))
            assert got[(spec.raw_name, col.name)] == (col.width, too_long, bad), (spec.raw_name, col.name)


def test_surrogate_key_law_on_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = q.surrogate_key(spark, folder).collect()
    rows, cols = _table(folder, TICKETS.raw_name)
    assert sorted(r.ticket_id for r in out) == list(range(1, len(rows) + 1))
    i, f, d = cols.index("trip_id"), cols.index("fare"), cols.index("issue_date")
    assert Counter((r.trip_id, r.fare, r.issue_date) for r in out) == Counter((r[i], r[f], r[d]) for r in rows)
    again = {(r.trip_id, r.fare, r.issue_date, r.ticket_id) for r in q.surrogate_key(spark, folder).collect()}
    assert again == {(r.trip_id, r.fare, r.issue_date, r.ticket_id) for r in out}
