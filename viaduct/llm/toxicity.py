"""Toxicity scores from a subsequence string-kernel support vector machine.

Two words are alike when they share many subsequences of three letters, near one another but not
necessarily adjacent: ``idiot`` still matches ``i.d.i.o.t`` or ``idxiot``. Each gap costs a factor, and
the kernel is normalised by word length. A Nyström map on landmark words turns the kernel into
coordinates, in which a linear support vector machine is trained on labelled sentences: every word
of a sentence is an example with the sentence's label, so words that occur only in toxic sentences
end up far from the rest. With the landmarks folded into one weight per subsequence, scoring a
new word costs no more than listing its subsequences. A document's score calibrates the margins of
its most toxic words to a probability.

Defined results: NULL, empty and wordless texts score as a text without any toxic word. Words count
once per text; case and accents don't matter; runs of single letters (``i d i o t``) are read as one word.
Rows with a NULL label or text don't take part in training. Training uses at most ``max_documents``
labelled documents and the ``max_words`` most frequent words of their sentences; it needs both labels.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.llm.chunks import lots
from viaduct.llm.files import stored

ORDER, SPAN, DECAY = 3, 6, 0.6
#: Letter codes: a to z, other letters in three shared codes, both ends of a word, and all that is no letter.
CODES, END, START, GAP = 32, 29, 30, 31
#: Offsets of the letters after the first, and what their gaps cost.
SHAPES = [(rest, DECAY ** (rest[-1] - ORDER + 1)) for rest in combinations(range(1, SPAN), ORDER - 1)]
LONGEST = 24
LANDMARKS = 512
#: Toxic sentences are the rarer ones and count for more.
TOXIC_WEIGHT = 5
#: Words whose margins a worker keeps between batches.
REMEMBERED_WORDS = 300_000
EDGES = ".,;:!?\"'()[]"
SPELT_OUT = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")


@lru_cache(maxsize=4096)
def _code(letter: str) -> int:
    base = unicodedata.normalize("NFKD", letter)[0]
    if "a" <= base <= "z":
        return ord(base) - 97
    return 26 + ord(base) % 3 if base.isalpha() else GAP


def letter_codes(words: list[str]) -> np.ndarray:
    """One row of letter codes per word of at most LONGEST letters, between START and END and then filled with GAP."""
    joined = "".join(w.ljust(LONGEST) for w in words)
    letters, inverse = np.unique(np.frombuffer(joined.encode("utf-32-le"), "<u4"), return_inverse=True)
    codes = np.array([_code(chr(c)) for c in letters.tolist()], np.int32)[inverse].reshape(len(words), LONGEST)
    rows = np.concatenate((np.full((len(words), 1), START, np.int32), codes, np.full((len(words), SPAN), GAP, np.int32)), axis=1)
    rows[np.arange(len(words)), [len(w) + 1 for w in words]] = END
    return rows


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of each word's subsequences and their weights (0 where a gap would take part), scaled to length 1."""
    codes = letter_codes(words)
    width = LONGEST + 1
    keys = np.empty((len(words), len(SHAPES) * width), np.int32)
    weights = np.empty(keys.shape, np.float32)
    for n, (rest, weight) in enumerate(SHAPES):
        part = [codes[:, o : o + width] for o in (0, *rest)]
        at = slice(n * width, (n + 1) * width)
        keys[:, at] = (part[0] * CODES + part[1]) * CODES + part[2]
        weights[:, at] = weight * ((part[0] != GAP) & (part[1] != GAP) & (part[2] != GAP))
    norm = np.sqrt((weights**2).sum(axis=1, keepdims=True))
    return keys, weights / np.maximum(norm, 1e-6)


def text_words(text: str | None) -> set[str]:
    """The distinct words of a whole text; words longer than LONGEST give overlapping parts."""
    text = (text or "").lower()
    words = {w.strip(EDGES) for w in text.split()}
    words.update("".join(m[0].split()) for m in SPELT_OUT.finditer(text))
    for word in [w for w in words if len(w) > LONGEST]:
        words.remove(word)
        words.update(word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return words


def _svm(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, ridge: float, rounds: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, solved by Newton steps on the margin violators.

    Row i of ``x`` stands for ``toxic[i]`` examples of one label and ``clean[i]`` of the other.
    """
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        margin = x @ w
        short, over = toxic * (margin < 1), clean * (margin > -1)
        gram = ridge * np.eye(len(w))
        for at in range(0, len(x), 1024):  # in parts, for the driver's memory
            part = x[at : at + 1024].astype(float)
            gram += (part * (short + over)[at : at + 1024, None]).T @ part
        new = np.linalg.solve(gram, x.T @ (short - over))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * 1e-2 * np.eye(len(w)), x.T @ (p - y) + ridge * 1e-2 * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    """``table`` has one weight per subsequence, ``bias`` the machine's offset, ``scale`` the calibration."""

    table: np.ndarray
    bias: float
    scale: np.ndarray | None = None

    def word_margins(self, words: list[str]) -> np.ndarray:
        out = [np.zeros(0)]
        for at in range(0, len(words), 4096):
            keys, weights = subsequences(words[at : at + 4096])
            out.append((self.table[keys] * weights).sum(axis=1) + self.bias)
        return np.concatenate(out)

    def features(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """The three highest word margins of each text (a text without words has those of an empty word)."""
        rows = []
        for lot in lots(texts):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            words = [text_words(t) for t in lot]
            new = list(set().union(*words).difference(known))
            known.update(zip(new, self.word_margins(new).tolist(), strict=True))
            for found in words:
                top = sorted(map(known.__getitem__, found), reverse=True)[:3]
                rows.append(top + [self.bias] * (3 - len(top)))
        return np.clip(np.array(rows).reshape(len(texts), 3), -2, 2)


def fit_words(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int = LANDMARKS, ridge: float = 0.01) -> ToxicityModel:
    """Trains the machine on how many toxic and clean sentences each word occurs in."""
    rate = toxic.sum() / max(1.0, toxic.sum() + clean.sum())
    contrast = (toxic - rate * (toxic + clean)) / np.sqrt(rate * (toxic + clean) + 1)
    order = np.argsort(-contrast, kind="stable")
    common = [i for i in np.argsort(-(toxic + clean), kind="stable") if contrast[i] <= 2]
    chosen = list(dict.fromkeys([*order[: landmarks * 3 // 4].tolist(), *common[: landmarks // 4]]))
    keys, weights = subsequences([words[i] for i in chosen])
    spread = np.zeros((CODES**ORDER, len(chosen)), np.float32)
    np.add.at(spread, (keys, np.arange(len(chosen))[:, None]), weights)

    def to_landmarks(some: list[str]) -> np.ndarray:
        k, w = subsequences(some)
        return np.einsum("nk,nkm->nm", w, spread[k])

    kernel = np.concatenate([to_landmarks([words[i] for i in chosen[at : at + 64]]) for at in range(0, len(chosen), 64)])
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    kept = values > 1e-3 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    x = np.ones((len(words), root.shape[1] + 1), np.float32)
    for at in range(0, len(words), 64):
        x[at : at + 64, :-1] = to_landmarks(words[at : at + 64]) @ root
    w = _svm(x, TOXIC_WEIGHT * toxic, clean, ridge)
    return ToxicityModel((spread @ (root @ w[:-1])).astype(np.float32), float(w[-1]))


def _feature_column(model: ToxicityModel):
    known: dict[str, float] = {}

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(model.features(texts.to_pylist(), known).tolist(), pa.list_(pa.float64()))

    return features


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_documents: int = 8000, max_words: int = 20_000) -> ToxicityModel | float:
    """A model from the texts of ``docs`` and the 0/1 column ``label`` of ``labels``, matched on ``doc_id``.

    Without examples of both labels there is nothing to learn; the share of toxic labels (0 if there
    are none) is returned instead and becomes every text's score.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("_toxic"))
    count, share = known.agg(F.count("*"), F.coalesce(F.avg("_toxic"), F.lit(0.0))).first()
    sampled = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_documents / max(count, 1)))
    texts = docs.where(F.col("text").isNotNull() & sampled).select("doc_id", "text")
    examples = stored(texts.join(known.where(sampled), "doc_id").select("text", "_toxic"), "toxicity-examples")

    @F.arrow_udf("array<string>")
    def words_of(sentences: pa.Array) -> pa.Array:
        return pa.array([sorted(text_words(s)) for s in sentences.to_pylist()], pa.list_(pa.string()))

    # Copied documents share their sentences; each distinct sentence is one example.
    sentences = examples.select(F.explode(F.split("text", r"[.!?\n]+")).alias("_sentence"), "_toxic").groupBy("_sentence").agg(F.max("_toxic").alias("_toxic"))
    words = sentences.select(F.explode(words_of("_sentence")).alias("word"), "_toxic").groupBy("word").agg(F.sum("_toxic").alias("toxic"), F.count("*").alias("n"))
    rows = words.where("word != ''").orderBy(F.desc("n"), "word").limit(max_words).collect()
    toxic = np.array([r["toxic"] for r in rows])
    clean = np.array([r["n"] for r in rows], float) - toxic
    if not (toxic.sum() and clean.sum()):
        return float(share)
    model = fit_words([r["word"] for r in rows], toxic, clean)
    found = examples.select(_feature_column(model)("text").alias("f"), "_toxic").collect()  # three numbers per example
    model.scale = _logistic(np.array([r["f"] for r in found]), np.array([r["_toxic"] for r in found]))
    return model


def score_documents(docs: DataFrame, model: ToxicityModel | float, score: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is toxic in the column ``score``."""
    if not isinstance(model, ToxicityModel):
        return docs.withColumn(score, F.lit(model))
    *weights, offset = model.scale.tolist()
    features = docs.withColumn("_margins", _feature_column(model)(F.col("text")))
    margin = sum((F.col("_margins")[i] * w for i, w in enumerate(weights)), F.lit(offset))
    return features.withColumn(score, 1 / (1 + F.exp(-margin))).drop("_margins")
