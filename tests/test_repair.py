"""The repairing transform against reference SQL that repairs the tables first and then counts the quarantine."""

import os
from collections import Counter

import duckdb
import pytest

from viaduct.plans import repair
from viaduct.sources.catalog import Warehouse
from viaduct.spec import DATE, DECIMAL
from viaduct.travel import queries
from viaduct.travel import reference_sql as sql
from viaduct.travel.model import ALL, TRIPS


def _repaired(column, kind):
    text = sql._trim(column)
    if kind == DATE:
        new, parse = f"regexp_replace({text}, '^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})$', '\\3/\\2/\\1')", sql._date
        fits = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    else:
        new, parse, fits = f"substr({text}, 3)", sql._money, f"{text} LIKE 'R$%'"
    return f"CASE WHEN {sql._bad(column, parse(column))} AND {fits} AND NOT {sql._bad(new, parse(new))} THEN {new} ELSE {column} END"


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_repairs_equal_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    con, expected = duckdb.connect(), Counter()
    for spec in ALL:
        con.execute(f"CREATE TABLE given_{spec.entity} AS SELECT * FROM read_parquet('{folder}/{spec.raw_name}.parquet')")
        kinds = {c.name: c.kind for c in spec.columns if c.kind in (DATE, DECIMAL)}
        columns = {c: _repaired(c, kinds[c]) if c in kinds else c for c in spec.raw_columns}
        rows = f"(SELECT DISTINCT * FROM given_{spec.entity})" if spec is TRIPS else f"given_{spec.entity}"
        if spec is not TRIPS:
            full = f"CASE WHEN length({sql._trim('trip_id')}) < 15 THEN lpad({sql._trim('trip_id')}, 15, '0') ELSE {sql._trim('trip_id')} END"
            ids = "(SELECT trip_id FROM given_trips)"
            columns["trip_id"] = f"CASE WHEN trip_id NOT IN {ids} AND {full} IN {ids} THEN {full} ELSE trip_id END"
        con.execute(f"CREATE TABLE {spec.raw_name} AS SELECT {', '.join(f'{v} AS {k}' for k, v in columns.items())} FROM {rows}")
        for column, text in columns.items():
            if text != column:
                name = "trip_id" if column == "trip_id" else "date" if kinds[column] == DATE else "money"
                expected[spec.raw_name, name] += con.execute(f"SELECT count(*) FROM {rows} WHERE {text} IS DISTINCT FROM {column}").fetchone()[0]
    for table, reason, n in con.execute(sql.QUARANTINE_COUNTS).fetchall():
        if reason in ("accepted", "rejected"):
            expected[table, reason] = n
    expected["raw_trips", "repeat"] = con.execute("SELECT (SELECT count(*) FROM given_trips) - (SELECT count(*) FROM raw_trips)").fetchone()[0]
    got = {(r["table_name"], r["name"]): r["rows"] for r in queries.silver_repair(spark, folder).collect()}
    assert len(got) == 24 and +expected == {k: n for k, n in got.items() if n}
    log = Warehouse(spark, database="travel_repaired").table(repair.LOG_TABLE)
    assert log.where("old_value = new_value").isEmpty() and log.count() == sum(n for (_, name), n in got.items() if name in ("trip_id", "date", "money"))
