"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often each byte followed the
two bytes, the one byte or no byte before it in the training texts. A byte is
coded in its longest known context; if it never followed there, an escape is
paid and the next shorter context is tried. With the counts frozen, every
language gives a text an exact code length, and the shortest one wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import LOWER, is_held_out, text_groups

UNKNOWN = "und"

# Symbols of the trees: 0 for anything that is no letter, 1-26 for a-z, then
# the 128 bytes that non-ASCII characters consist of.
SYMBOLS = 27 + 128
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, SYMBOLS)

# Languages counted side by side in a task before their counts are passed on.
_COUNTED_AT_ONCE = 16


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the two before it as one number, and where each text
    begins among them. Case and repeated gaps between words are dropped."""
    data = LOWER[data]
    # Latin capitals with accents: the second byte after 0xC3.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 0x20
    symbols = _SYMBOL[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    gap = symbols == 0
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    keep |= first[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
    symbols = symbols[keep]
    before = np.zeros_like(symbols)
    before[1:] = symbols[:-1]
    begin = kept[:-1][kept[:-1] < kept[1:]]
    before[begin] = 0
    earlier = np.zeros_like(symbols)
    earlier[1:] = before[:-1]
    earlier[begin] = 0
    return (earlier * SYMBOLS + before) * SYMBOLS + symbols, kept


class ContextTrees:
    """Frozen code lengths, in bits, of every language."""

    def __init__(self, languages: list[str], codes: np.ndarray, counts: np.ndarray):
        """``counts`` has a row for each trigram of ``codes`` and a column for each language."""
        n = len(languages)
        self.languages = languages
        pairs, single = np.zeros((SYMBOLS ** 2, n)), np.zeros((SYMBOLS, n))
        np.add.at(pairs, codes % SYMBOLS ** 2, counts)
        np.add.at(single, codes % SYMBOLS, counts)
        # Chance of a symbol without context, then after one, then after two symbols.
        chance = self._with_escape(single[None], np.full((1, SYMBOLS, n), 1 / SYMBOLS))[0]
        pairs = pairs.reshape(SYMBOLS, SYMBOLS, n)
        pair_chance = self._with_escape(pairs, np.broadcast_to(chance, pairs.shape)).reshape(-1, n)
        context = codes // SYMBOLS
        total, distinct = np.zeros((SYMBOLS ** 2, n)), np.zeros((SYMBOLS ** 2, n))
        np.add.at(total, context, counts)
        np.add.at(distinct, context, counts > 0)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        seen = counts / np.maximum(total + distinct, 1)[context]
        shorter = escape[context] * pair_chance[codes % SYMBOLS ** 2]
        bits = -np.log2(np.where(counts > 0, seen, shorter))
        self.codes = codes
        self.bits = bits.astype(np.float32)
        self.escape_bits = -np.log2(escape).astype(np.float32)
        self.pair_bits = -np.log2(pair_chance).astype(np.float32)
        self.row = None

    @staticmethod
    def _with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total = counts.sum(axis=1, keepdims=True)
        distinct = (counts > 0).sum(axis=1, keepdims=True)
        scale = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, distinct / scale, 1.0)
        return np.where(counts > 0, counts / scale, escape * shorter)

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each language takes for each text."""
        if self.row is None:
            self.row = np.full(SYMBOLS ** 3, -1, np.int32)
            self.row[self.codes] = np.arange(len(self.codes))
        codes, first = _trigrams(data, bounds)
        row = self.row[codes]
        bits = self.bits[row]
        new = np.flatnonzero(row < 0)
        bits[new] = self.escape_bits[codes[new] // SYMBOLS] + self.pair_bits[codes[new] % SYMBOLS ** 2]
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        filled = np.flatnonzero(first[:-1] < first[1:])
        if len(filled):
            out[filled] = np.add.reduceat(bits, first[filled], axis=0, dtype=np.float64)
        return out


def train(docs: DataFrame) -> ContextTrees | None:
    """Context trees of every value of ``lang`` from all of its texts in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def rows():
            for lang, total in totals.items():
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                    ["lang", "code", "n"])
            totals.clear()

        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                if lang not in totals and len(totals) >= _COUNTED_AT_ONCE:
                    yield from rows()
                total = totals.setdefault(lang, np.zeros(SYMBOLS ** 3, np.int64))
                for data, bounds in text_groups(batch.column("text").filter(pa.compute.equal(langs, lang))):
                    codes, counts = np.unique(_trigrams(data, bounds)[0], return_counts=True)
                    total[codes] += counts
        yield from rows()

    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
            .mapInArrow(count, "lang string, code bigint, n bigint")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    if rows.empty:
        return None
    languages, codes = sorted(rows["lang"].unique()), np.unique(rows["code"])
    counts = np.zeros((len(codes), len(languages)))
    counts[np.searchsorted(codes, rows["code"]), np.searchsorted(languages, rows["lang"])] = rows["n"]
    return ContextTrees(languages, codes, counts)


def identify_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``docs`` with a column ``language`` (lang, score); one of that name is replaced.

    The score is the chance of the language among those learned, were all
    equally frequent. Texts that are missing or have no letter, and all texts
    when nothing was learned, are ``und`` with score 0. On a tie the first
    language in alphabetical order wins.
    """
    kind = "struct<lang:string,score:double>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return docs.withColumn("language", unknown)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf(kind)
    def predict(text: pa.Array) -> pa.Array:
        trees, best, score = shared.value, [], []
        for data, bounds in text_groups(text):
            bits = trees.code_lengths(data, bounds)
            best.append(bits.argmin(axis=1))
            score.append(1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1))
        names = np.array(trees.languages, object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.concatenate(best)] if best else [], pa.string()),
             pa.array(np.concatenate(score) if score else [], pa.float64())], ["lang", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", predict.asNondeterministic()("text")).withColumn(
        "language", F.when(has_letter, F.col("language")).otherwise(unknown))


def language_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, learned from
    the languages given for the documents that are not held out."""
    trees = train(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), trees).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
