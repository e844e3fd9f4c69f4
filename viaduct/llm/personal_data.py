"""Personal data in whole texts: fixed forms, plus identifiers that their context gives away.

Four kinds have a fixed form: email addresses, IP addresses, payment cards (with their check digit) and
international phone numbers. These are the seeds. The two words before a seed are a lexical pattern;
patterns and the things found in their slots form a graph that Spark scores in turns: a pattern is as
good as the share of its distinct instances that are known to be of one kind, an instance as good
as its patterns together. Patterns with a high score and enough support then mark identifiers that
have no fixed form, such as a phone number without country code after "reach me at".

Spans are [start, end) in code points. Found spans never overlap those of fixed form. Defined results:
NULL and empty texts have no spans; texts are read whole; repeated rows count once per distinct
instance, so copies don't lend a pattern support. A column that has the name of an output column is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.llm.files import stored

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs so many distinct instances, and patterns and instances so high a score.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.8, 3

# Every number of a fixed form lies in one such stretch.
NUMBERS = re.compile(r"\+?[0-9][\x20().0-9-]*")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What a pattern's slot can hold: a number of 7 to 19 digits, or an address spelt another way.
LOOSE_NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9])")
LOOSE_ADDRESS = re.compile(r"[\w.+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[\w-]{1,64}(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[\w-]{1,64})+")
CONTEXT = re.compile(r"([^\W\d_]+)[^\w]+([^\W\d_]+)[^\w+(]*\Z")

SPAN = "struct<kind:string,start:int,end:int>"
SLOT = "struct<context:string,instance:string,kind:string,may_be:array<string>,start:int,end:int>"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """From each domain back over its local part, so long runs of letters are read once."""
    spans, free = [], 0
    for m in AT_DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < m.start():
            spans.append((start, m.end()))
            free = m.end()
    return spans


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """All spans of the four kinds, by kind and start; per kind leftmost and non-overlapping."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = _emails(text)
    for area in NUMBERS.finditer(text):
        where = area.span()
        if where[1] - where[0] < 7:
            continue
        found["ip"] += [m.span() for m in IP.finditer(text, *where) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text, *where):
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found["card"].append(m.span())
        found["phone"] += [m.span() for m in PHONE.finditer(text, *where) if 8 <= len(_digits(m[0])) <= 15]
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _context(text: str, start: int) -> str | None:
    m = CONTEXT.search(text, max(0, start - 80), start)
    return f"{m[1]} {m[2]}".lower() if m else None


def slots(text: str, fixed: list[tuple[str, int, int]]) -> list[dict]:
    """The seeds and the other identifier-like strings of a text, each with the two words before it."""
    out = [{"context": _context(text, a), "instance": text[a:b].lower(), "kind": kind, "may_be": [kind], "start": a, "end": b} for kind, a, b in fixed]
    taken = sorted((a, b) for _, a, b in fixed)

    def is_free(a: int, b: int) -> bool:
        at = bisect_right(taken, (b, -1))
        return not any(x < b and a < y for x, y in taken[max(0, at - 3) : at + 1])

    loose = [(m.span(), ["email"]) for m in LOOSE_ADDRESS.finditer(text)] if "@" in text or "at)" in text or "at]" in text else []
    for area in NUMBERS.finditer(text):
        if area.end() - area.start() >= 7:
            for m in LOOSE_NUMBER.finditer(text, max(0, area.start() - 1), area.end()):
                count = len(_digits(m[0]))
                loose.append((m.span(), [k for k, fits in (("card", count >= 12), ("phone", count <= 15)) if fits]))
    for (a, b), may_be in loose:
        if is_free(a, b):
            out.append({"context": _context(text, a), "instance": text[a:b].lower(), "kind": None, "may_be": may_be, "start": a, "end": b})
    return [s for s in out if s["context"]]


def _scanned(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        fixed = fixed_forms(text or "")
        rows.append({"fixed": [{"kind": k, "start": a, "end": b} for k, a, b in fixed], "slots": slots(text or "", fixed)})
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    slot = pa.struct([("context", pa.string()), ("instance", pa.string()), ("kind", pa.string()), ("may_be", pa.list_(pa.string())), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([("fixed", pa.list_(span)), ("slots", pa.list_(slot))]))


def score_patterns(edges: DataFrame) -> DataFrame:
    """Scores contexts per kind (context, kind, score) from edges context, instance, kind (NULL if unknown), may_be.

    In each round the contexts' scores follow from their instances and the unknown instances' from their contexts.
    """
    edges = stored(edges.distinct(), "pattern-edges")
    sizes = edges.groupBy("context").agg(F.countDistinct("instance").alias("size")).where(F.col("size") >= SUPPORT)
    believed = edges.where("kind IS NOT NULL").select("context", "instance", "kind", F.lit(1.0).alias("belief"))
    patterns = None
    for _ in range(ROUNDS):
        support = believed.groupBy("context", "kind").agg(F.sum("belief").alias("support"))
        patterns = stored(support.join(sizes, "context").select("context", "kind", (F.col("support") / (F.col("size") + 0.5)).alias("score")).where("score >= 0.5"), "patterns")
        unknown = edges.where("kind IS NULL").select("context", "instance", F.explode("may_be").alias("kind")).join(patterns, ["context", "kind"])
        # Independent patterns: an instance is wrong only if all of its patterns are.
        belief = unknown.groupBy("instance", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.999)))))).alias("belief"))
        found = unknown.select("context", "instance", "kind").join(belief, ["instance", "kind"]).select("context", "instance", "kind", "belief")
        believed = edges.where("kind IS NOT NULL").select("context", "instance", "kind", F.lit(1.0).alias("belief")).unionByName(found)
    return patterns.where(F.col("score") >= CONFIDENCE)


def _in_order(spans: Column) -> Column:
    """By kind as listed, then by start."""
    rank = F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(rank), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: doc_id, the spans of fixed form in ``fixed``, and in ``spans`` these and those found by context."""
    scan = F.arrow_udf(_scanned, f"struct<fixed:array<{SPAN}>,slots:array<{SLOT}>>")
    scanned = stored(docs.select("doc_id", scan(F.col(text)).alias("_found")).select("doc_id", "_found.fixed", "_found.slots"), "personal-data")
    all_slots = scanned.select("doc_id", F.explode("slots").alias("slot")).select("doc_id", "slot.*")
    patterns = score_patterns(all_slots.select("context", "instance", "kind", "may_be"))
    unknown = all_slots.where("kind IS NULL").select("doc_id", "context", "start", "end", F.explode("may_be").alias("kind"))
    best = F.max_by(F.struct("kind", "start", "end"), F.struct("score", "kind"))
    found = unknown.join(patterns, ["context", "kind"]).groupBy("doc_id", "start", "end").agg(best.alias("span"))
    by_doc = found.groupBy("doc_id").agg(F.collect_list("span").alias("more"))  # no more than one document's spans
    joined = scanned.select("doc_id", "fixed").join(by_doc, "doc_id", "left")
    return joined.select("doc_id", "fixed", _in_order(F.concat("fixed", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
