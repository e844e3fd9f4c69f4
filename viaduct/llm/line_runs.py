"""Deletes later copies of repeated runs of lines.

Every document is a sequence of line ids. Prefix doubling names the runs of 1, 2, 4, ... lines that
start at each line: the name of a run follows from the names of its two halves, so equal runs have
equal names everywhere in the corpus. Stepping down through the doubled lengths finds, at each
line, the shortest run with ``min_words`` words and its name. Suffixes with one name share that run:
they form a common-prefix interval, whose first member (smallest document id, then line) stays
while the others are later copies. In the document of the first one, a later copy begins only after its end, so a
run that repeats right away, or overlaps itself, stays whole once. Runs are also read from their last line backwards, so that
neighbouring runs of an interval join into the maximal repeated run, up to its last short line.

All of it is array expressions on single documents and one grouping by name; lines are never
compared in pairs.

Defined results: NULL and empty texts stay as they are, and so do rows whose id is NULL; blank lines
count only inside a run; rows with one id count as one document. Words are separated by white space of
any kind, tabs and no-break spaces included, and a line without words is blank. Columns named
``removed_lines`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaduct.llm.files import stored

#: A word: characters without white space, in Java's regular expressions.
WORD = r"\P{IsWhite_Space}+"


def _runs(lines: DataFrame, min_words: int, backwards: bool) -> DataFrame:
    """For each line the shortest run from it on with ``min_words`` words: columns doc_id, name, first, last."""
    levels = min_words.bit_length()  # every line in a run has a word, so longer runs are never needed
    at = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("words", i) > 0)
    df = lines.withColumn("at", F.reverse(at) if backwards else at)
    salt = "backwards" if backwards else "forwards"
    df = df.withColumn("name0", F.transform("at", lambda i: F.xxhash64(F.lit(salt), F.get("lines", i))))
    df = df.withColumn("words0", F.transform("at", lambda i: F.get("words", i))).drop("lines", "words")
    for k in range(levels - 1):
        half = 1 << k
        name, words = F.col(f"name{k}"), F.col(f"words{k}")
        df = df.withColumn(f"name{k + 1}", F.transform(name, lambda x, i: F.xxhash64(x, F.get(name, i + half))))
        df = df.withColumn(f"words{k + 1}", F.transform(words, lambda x, i: x + F.get(words, i + half)))
    df = df.withColumn("run", F.transform("name0", lambda x: F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("name"))))
    for k in reversed(range(levels)):
        name, words = F.col(f"name{k}"), F.col(f"words{k}")

        def longer(run: Column, i: Column) -> Column:
            end = i + run["n"]
            more = F.struct((run["n"] + (1 << k)).alias("n"), (run["words"] + F.get(words, end)).alias("words"), F.xxhash64(run["name"], F.get(name, end)).alias("name"))
            return F.when(run["words"] + F.get(words, end) < min_words, more).otherwise(run)

        df = df.withColumn("run", F.transform("run", longer))
    # One line more reaches min_words, if the document has it.
    closed = F.transform(
        "run",
        lambda run, i: F.struct(
            F.xxhash64(run["name"], F.get("name0", i + run["n"])).alias("name"),
            (run["words"] + F.get("words0", i + run["n"])).alias("words"),
            F.get("at", i).alias("a"),
            F.get("at", i + run["n"]).alias("b"),
        ),
    )
    found = df.select("doc_id", F.explode(closed).alias("run")).where("run.b IS NOT NULL")
    return found.select("doc_id", "run.name", "run.words", F.least("run.a", "run.b").alias("first"), F.greatest("run.a", "run.b").alias("last"))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The maximal runs of lines that an earlier place in the corpus already has: doc_id, first, last (line numbers from 0)."""
    lines = docs.where("doc_id IS NOT NULL AND text != ''").select("doc_id", F.split("text", "\n").alias("lines"))
    lines = lines.withColumn("words", F.transform("lines", lambda line: F.regexp_count(line, F.lit(WORD))))
    runs = stored(_runs(lines, min_words, False).unionByName(_runs(lines, min_words, True)), "line-runs")
    place = F.struct("doc_id", "first", "last")
    intervals = runs.groupBy("name", "words").agg(F.min(place).alias("original"), F.max(place).alias("final")).where("original != final").drop("final")
    inside = (F.col("doc_id") == F.col("original.doc_id")) & (F.col("first") <= F.col("original.last"))
    later = runs.join(intervals, ["name", "words"]).where(~inside)
    # Overlapping and adjacent runs of a document join into maximal ones.
    by_line = Window.partitionBy("doc_id").orderBy("first", "last")
    before = by_line.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    numbered = later.select("doc_id", "first", "last").distinct().withColumn("opens", opens).withColumn("run", F.sum(F.col("opens").cast("int")).over(by_line))
    return numbered.groupBy("doc_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def delete_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies in ``text``; ``removed_lines`` tells how many lines each lost."""
    docs = docs.drop("removed_lines")
    cuts = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("_cut_id")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_cuts"))
    lines = F.split("text", "\n")
    # What stays: the lines before each cut, and those after the last one.
    kept = F.transform("_cuts", lambda cut, i: F.struct(F.coalesce(F.get("_cuts", i - 1)["last"] + 1, F.lit(0)).alias("start"), cut["first"].alias("end")))
    kept = F.concat(kept, F.array(F.struct((F.element_at("_cuts", -1)["last"] + 1).alias("start"), F.size("_lines").alias("end"))))
    joined = docs.join(cuts, F.col("doc_id") == F.col("_cut_id"), "left").withColumn("_lines", F.when(F.col("_cuts").isNotNull(), lines))
    rest = F.flatten(F.transform(kept, lambda k: F.slice("_lines", k["start"] + 1, k["end"] - k["start"])))
    shorter = joined.withColumn("_rest", F.when(F.col("_cuts").isNotNull(), rest))
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join("_rest", "\n"))
    removed = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size("_lines") - F.size("_rest"))
    return shorter.withColumn("text", text).withColumn("removed_lines", removed).select(*docs.columns, "removed_lines")
