"""End-to-end refresh from a ZIP archive and streaming ingest, on made-up golden rows."""

import os
import tempfile
import uuid
import zipfile
from collections import Counter
from threading import Barrier

import pytest
from golden import golden_raw

from viaduct.plans import jobs
from viaduct.sources.catalog import Warehouse
from viaduct.streaming import ingest as streaming
from viaduct.travel.model import ALL, member_name


def _csv(df, spec, short_last=False):
    def q(v):
        return '"' + (v or "").replace('"', '""') + '"'

    lines = [";".join(q(c) for c in spec.raw_columns)]
    for i, row in enumerate(df.collect()):
        values = list(row)
        if short_last and i == 0:
            values = values[: len(values) - 2]  # a short line: its two last fields are missing
        lines.append(";".join(q(v) for v in values))
    return ("\n".join(lines) + "\n").encode("iso-8859-1")


def _archive(spark, folder):
    raw = golden_raw(spark)
    path = os.path.join(folder, "2025_export.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for spec in ALL:
            z.writestr(member_name(spec, "2025"), _csv(raw.of(spec), spec, short_last=spec.entity == "legs"))
    return path


def _content(df):
    def freeze(v):
        if isinstance(v, list):
            return tuple(freeze(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, freeze(x)) for k, x in v.items()))
        return v

    return Counter(tuple(freeze(v) for v in r) for r in df.collect())


def test_members_of_an_archive_are_loaded_side_by_side(spark, tmp_path):
    class Meeting(Warehouse):
        all_here = Barrier(len(ALL), timeout=60)

        def write_version(self, *args, **options):
            self.all_here.wait()
            return super().write_version(*args, **options)

    wh = Meeting(spark, database=f"e2e_{uuid.uuid4().hex[:8]}")
    loaded = {r.table_name: r.rows for r in jobs.raw_ingest(spark, _archive(spark, str(tmp_path)), wh).collect()}
    assert loaded == {spec.raw_name: golden_raw(spark).of(spec).count() for spec in ALL}


def test_full_refresh_is_repeatable(spark):
    folder = tempfile.mkdtemp(prefix="run-e2e-", dir="/tmp")
    archive = _archive(spark, folder)
    wh = Warehouse(spark, database=f"e2e_{uuid.uuid4().hex[:8]}")
    first = {r.table_name: r.rows for r in jobs.full_refresh(spark, archive, wh).collect()}
    assert first["raw_trips"] == 5 and first["raw_legs"] == 7 and first["gold_top_agencies_by_cost"] == 3
    assert len(first) == 17
    snapshot = {t: _content(wh.table(t)) for t in first}
    second = {r.table_name: r.rows for r in jobs.full_refresh(spark, archive, wh).collect()}
    assert second == first
    assert {t: _content(wh.table(t)) for t in first} == snapshot
    # The short leg line was padded with '' (its day count and mission), not dropped.
    assert wh.table("raw_legs").where("per_diem_days = '' AND mission = ''").count() >= 1


def test_stream_ingest_survives_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    raw = golden_raw(spark)
    spec = ALL[3]  # legs
    rows = raw.of(spec).collect()
    landing = os.path.join(root, "in")
    os.makedirs(landing)
    wh = Warehouse(spark, database=f"s_{uuid.uuid4().hex[:8]}", root=os.path.join(root, "tables"))
    checkpoint = os.path.join(root, "chk")
    for wave in (rows[:3], rows[3:]):
        name = f"trecho_{len(os.listdir(landing)):02d}.csv"
        with open(os.path.join(landing, name), "wb") as f:
            f.write(_csv(spark.createDataFrame(wave, raw.of(spec).schema), spec))
        streaming.start_table_ingest(spark, landing, spec, wh, checkpoint).awaitTermination()
    summary = streaming.table_summary(wh, spec.raw_name).collect()[0]
    assert (summary.rows, summary.files) == (7, 2)
    got = Counter(tuple(r) for r in wh.table(spec.raw_name).collect())
    assert got == Counter(tuple(r) for r in rows)
    wh.replace(raw.of(spec), spec.raw_name)
    with pytest.raises(ValueError, match="rows of other jobs"):
        streaming.start_table_ingest(spark, landing, spec, wh, checkpoint)
    assert wh.table(spec.raw_name).count() == 7
