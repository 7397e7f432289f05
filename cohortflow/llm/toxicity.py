"""Toxicity scores that see through disguised spelling.

Words may be disguised by look-alike characters (``1d10t``), spaces or dots
between letters (``i d i o t``) and repetition (``idiooot``). Each disguised
token is a lattice of the letters that it may stand for; Viterbi decoding under
a character language model of the whole corpus picks the likeliest reading.
The restored words are then scored by a logistic model over words and word
beginnings, learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import KeyTable, is_held_out, kept, written

# Labelled documents of either class that the classifier is fitted on, picked
# by a hash of their id.
SAMPLE_PER_CLASS = 4000
MAX_FEATURES = 500
# Least likelihood ratio statistic (G) of a word, or word beginning, to be used.
MIN_EVIDENCE = 9.0
# Penalty on the squared weight of each word.
RIDGE = 0.1
THRESHOLD = 0.7

# Letters of the language model: a-z and the Latin-1 letters from U+00DF on;
# all other characters count as a word's edge.
EDGE, LETTERS = 0, 26 + 33
# Slots of a worker's table of known tokens, as a power of two.
TABLE_BITS = 21
# Letters that a task gathers before it adds them to its counts.
COUNTED_LETTERS = 1 << 20

# What a character can stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# Cost in nats of writing a letter as a look-alike, and of each letter repeated
# beyond what the word has.
SWAP_COST, REPEAT_COST = 1.0, 0.5

# Letters, or signs that look like some, with one sign or space between each two,
# or with the same longer gap.
_LETTER = r"(?:[^\W_]|[@$!|+€])"
_SPACED = re.compile(rf"(?<![^\W_])(?=[^\W_]|[@$!|+€][\W_]{{1,5}}[^\W_]){_LETTER}"
                     rf"(?:(?:[\W_]{_LETTER}){{2,}}|([\W_]{{2,5}}){_LETTER}(?:\1{_LETTER})+)(?![^\W_])")
_PARTS = re.compile(r"(?<![@$!|+€])([@$!|+€]*+)([^\W_]+(?:[@$!|+€]+[^\W_]+)*+)([@$!|+€]*+)")
# Words written in signs alone, as "@$$".
_SIGNS = re.compile(r"(?<![\w@$!|+€])[@$!|+€]{3,}+(?![\w@$!|+€])")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_DOUBLE = re.compile(r"([^\W\d_])\1")

_CODES = np.zeros(256, np.int64)
_CODES[97:123] = np.arange(1, 27)
_CODES[0xDF:0x100] = np.arange(27, 27 + 33)


def _code(letter: str) -> int:
    return int(_CODES[ord(letter)]) if ord(letter) < 256 else EDGE


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow one another in the texts, by code."""
    size = LETTERS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, triples, held = np.zeros(size ** 3, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                # Characters beyond Latin-1 become "?", which is no letter.
                letters = np.frombuffer((text.as_py() or "").lower().encode("latin-1", "replace"), np.uint8)
                codes = np.concatenate([[0, 0], _CODES[letters], [0]])
                triples.append((codes[:-2] * size + codes[1:-1]) * size + codes[2:])
                held += len(codes)
                if held >= COUNTED_LETTERS:
                    total += np.bincount(np.concatenate(triples), minlength=size ** 3)
                    triples, held = [], 0
        if triples:
            total += np.bincount(np.concatenate(triples), minlength=size ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    rows = (docs.select("text").mapInArrow(count, "code bigint, n bigint")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(size ** 3)
    for code, n in rows:
        counts[code] = n
    return counts.reshape(size, size, size)


class SpellingModel:
    """Restores disguised words under a character trigram model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 0.1
        single = pairs / pairs.sum(axis=1, keepdims=True)
        # Trigrams are smoothed with the bigram model.
        total = counts.sum(axis=2, keepdims=True)
        self.cost = (-np.log((counts + 5 * single[None]) / (total + 5))).tolist()

    def restore(self, token: str) -> str:
        """The likeliest letters behind ``token`` (in lower case)."""
        # (two last codes) -> (cost, letters)
        paths = {(0, 0): (0.0, "")}
        at = 0
        while at < len(token):
            sign, end = token[at], at + 1
            while end < len(token) and token[end] == sign:
                end += 1
            run, at = end - at, end
            readings = [(c, SWAP_COST * run) for c in LOOKALIKES.get(sign, "")]
            if sign.isalpha() or not readings:
                readings.append((sign, 0.0))
            after: dict = {}
            for letter, cost in readings:
                code = _code(letter)
                for length in range(1, min(run, 2) + 1):
                    extra = cost + REPEAT_COST * (run - length)
                    for (a, b), (spent, word) in paths.items():
                        spent += extra
                        for _ in range(length):
                            spent += self.cost[a][b][code]
                            a, b = b, code
                        if (a, b) not in after or spent < after[a, b][0]:
                            after[a, b] = spent, word + letter * length
            paths = after
        return min((spent + self.cost[a][b][0], word) for (a, b), (spent, word) in paths.items())[1]

    def words(self, token: str) -> list[str]:
        """The restored words of a token without white space, in lower case.

        Doubled letters, and signs at either end that look like letters, may
        well be meant as they are: such words count in both readings.
        """
        out = []
        for before, part, after in _PARTS.findall(token):
            if not any(map(str.isalpha, part)):
                continue
            if part.isalpha() and not _TRIPLE.search(part):
                out.append(part)
                if _DOUBLE.search(part):
                    out.append(self.restore(part))
            else:
                out.append(self.restore(part))
            out += [self.restore(x) for x in {before + part, part + after, before + part + after} - {part}]
        out += [self.restore(x) for x in _SIGNS.findall(token) if len(set(x)) > 1]
        return list(dict.fromkeys(out))

    def features(self, token: str) -> tuple[str, ...]:
        """The restored words of a token and their beginnings of 4 to 6 letters, each once."""
        return tuple({f for word in self.words(token)
                      for f in (f"{word} ", *(word[:n] for n in (4, 5, 6) if len(word) >= n))})


class _Tokens(dict):
    """A value for each token, computed when first seen."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, token):
        if len(self) >= 1_000_000:
            self.clear()
        self[token] = value = self.compute(token)
        return value


def tokens(text: str | None) -> set[str]:
    """The distinct tokens of a text, in lower case. Letters that are spelt out
    with spaces or signs between them count as one more token; as a word of one
    letter may stand beside them, so do those without the first, the last or both."""
    text = (text or "").lower()
    found = set(text.split())
    for spelt in _SPACED.finditer(text):
        letters = spelt[0][::1 + len(spelt[1] or " ")]
        found |= {letters, letters[1:], letters[:-1], letters[1:-1]} if len(letters) > 3 else {letters}
    return found


def _fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a regularised logistic model by Newton's method, intercept last."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    beta, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (labels - p)) - ridge * beta
        curvature = (x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return beta


def train(docs: DataFrame, labels: DataFrame, *,
          sample_per_class: int = SAMPLE_PER_CLASS) -> tuple[SpellingModel, dict[str, float], float]:
    """(spelling model, weight of each feature, intercept).

    The spelling model counts the letters of all documents. The classifier
    learns from labelled documents that are not held out, at most
    ``sample_per_class`` of either class, weighted back to their true share.
    Without labels of both classes every document gets the share of toxic ones,
    or 0 when there are no labels.
    """
    spelling = SpellingModel(letter_counts(docs))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return spelling, {}, 30.0 if 1 in total else -30.0
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("toxic = 1").orderBy(*order).limit(sample_per_class).union(
        known.where("toxic = 0").orderBy(*order).limit(sample_per_class))
    shared = docs.sparkSession.sparkContext.broadcast(spelling)

    @F.arrow_udf("array<string>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = _Tokens(shared.value.features)
        for batch in texts:
            yield pa.array([list(set().union(*(seen[t] for t in tokens(x.as_py())))) for x in batch],
                           pa.list_(pa.string()))

    # At most 2 * sample_per_class short rows are broadcast.
    sample = written(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                     .select("toxic", features("text").alias("features")), "labelled")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return spelling, {}, math.log(total[1] / total[0])
    toxic, clean = F.col("toxic_docs"), F.col("clean_docs")
    share = n[1] / (n[0] + n[1])
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    both = toxic + clean
    evidence = 2 * (part(toxic, both * share) + part(clean, both * (1 - share))
                    + part(n[1] - toxic, (n[0] + n[1] - both) * share)
                    + part(n[0] - clean, (n[0] + n[1] - both) * (1 - share)))
    chosen = [r["feature"] for r in (
        sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.sum("toxic").alias("toxic_docs"), F.sum(1 - F.col("toxic")).alias("clean_docs"))
        .where(toxic * n[0] > clean * n[1]).withColumn("evidence", evidence)
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect())]
    column = {f: i for i, f in enumerate(chosen)}
    rows = sample.select("toxic", F.array_intersect("features", F.lit(chosen) if chosen else F.array().cast("array<string>"))
                         .alias("features")).collect()
    x = np.zeros((len(rows), len(chosen)))
    for i, row in enumerate(rows):
        x[i, [column[f] for f in row["features"]]] = 1
    y = np.array([r["toxic"] for r in rows], float)
    weights = np.where(y == 1, total[1] / n[1], total[0] / n[0])
    beta = _fit(x, y, weights * len(y) / weights.sum())
    return spelling, dict(zip(chosen, beta[:-1].tolist())), float(beta[-1])


class Scorer:
    """Scores texts, and remembers the weighted features of the tokens it has seen."""

    def __init__(self, spelling: SpellingModel, weights: dict[str, float], intercept: float):
        self.spelling, self.weights, self.intercept = spelling, weights, intercept
        # Each token's place in ``kinds``, the different sets of weighted features.
        self.table, self.kinds, self.places = KeyTable(TABLE_BITS), [()], {(): 0}

    def weighted(self, text: str | None) -> set[str]:
        """The features of a text that have a weight."""
        found = list(tokens(text))
        keys = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
        numbers, known = self.table.get(keys)
        new = np.flatnonzero(~known)
        if len(new):
            for i in new.tolist():
                kind = tuple(sorted(f for f in self.spelling.features(found[i]) if f in self.weights))
                if kind not in self.places:
                    self.places[kind] = len(self.kinds)
                    self.kinds.append(kind)
                numbers[i] = self.places[kind]
            self.table.put(keys[new], numbers[new])
        return {f for number in numbers[numbers > 0].tolist() for f in self.kinds[number]}

    def score(self, texts: pa.Array) -> pa.Array:
        totals = [self.intercept + sum(self.weights[f] for f in sorted(self.weighted(x.as_py()))) for x in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(totals, float), -30, 30))))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, **options) -> Callable[[str], Column]:
    """A function that scores a text column from 0 to 1 (likelier toxic).

    ``docs`` needs doc_id and text, ``labels`` needs doc_id and toxic (0 or 1). A
    score depends on the text alone; a missing text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, **options))
    model = uuid4().hex

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = kept((Scorer, model), lambda: Scorer(*shared.value))
        for batch in texts:
            yield scorer.score(batch)

    return score.asNondeterministic()


def score_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` with a column ``toxicity``, the score of ``toxicity_scorer``.

    Other columns pass through and a column ``toxicity`` is replaced.
    """
    return docs.withColumn("toxicity", toxicity_scorer(docs, labels, **options)("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return docs.where(toxicity_scorer(docs, labels)("text") < threshold)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (0 or 1)."""
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
