"""Text quality: counts of junk signs, and a sequence model over lines.

A linear-chain conditional random field labels each line of a text as content
or boilerplate, seeing the line's make-up and its neighbours' labels. The share
of words in content lines decides whether a text is kept. Plain rules on length
and repetition reject a text beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import find_words, text_groups, word_keys

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
# Labelled documents of either quality that the model is fitted on, picked by a
# hash of their id.
SAMPLE_PER_CLASS = 1500
# Training splits longer line sequences into pieces of this length.
_PIECE = 32

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def _byte_class(signs: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(signs.encode())] = True
    return out


_SYMBOL = _byte_class("#*$%&|<>")
_CODE_SIGN = _byte_class("{}[]=_\\~^`/+@")
_DIGIT = _byte_class("0123456789")
_CAPITAL = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_STOP = _byte_class(".!?,;:")
_LATER = (np.arange(256) & 0xC0) == 0x80  # bytes of a character after its first

FEATURES = ("bias", "length", "symbols", "code signs", "digits", "capitals", "punctuation",
            "word length", "repeated neighbours", "few distinct words", "repeated line")


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more under the same owner."""
    mixed = keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(mixed)
    double = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(mixed, double) if len(double) else np.zeros(len(keys), bool)


def measure(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], tuple]:
    """Counts per text, and (features, words, first line of each text) of all
    lines that have a word."""
    rows = len(bounds) - 1
    starts, ends, first = find_words(data, bounds, _WORD)
    keys = word_keys(data, starts, ends)
    text = np.repeat(np.arange(rows), np.diff(first))

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at]
        return sums[1:] - sums[:-1]

    # Words inside windows that the text holds more than once.
    begin = np.flatnonzero(np.arange(len(keys)) + WINDOW <= first[text + 1]) if len(keys) else np.zeros(0, int)
    window = np.zeros(len(begin), np.uint64)
    for i in range(WINDOW):
        window = (window ^ keys[begin + i]) * np.uint64(0xD6E8FEB86659FD93)
        window ^= window >> np.uint64(29)
    edge = np.zeros(len(keys) + 1, np.int64)
    twice = begin[_repeats(window, text[begin])]
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + WINDOW, -1)
    repeated = np.cumsum(edge)[:-1] > 0

    # Lines end at a line feed or at the end of their text.
    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_at = np.concatenate([line_start, [len(data)]])
    has_feed = np.isin(line_at[1:] - 1, breaks)
    line_word = np.searchsorted(starts, line_at)
    words = np.diff(line_word)
    filled = words > 0
    line_text = np.searchsorted(bounds, line_start, "right") - 1
    line_keys = word_keys(data, line_start, line_at[1:] - has_feed)
    mixed = line_keys ^ (line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = np.ones(len(line_start), bool)
    place = np.flatnonzero(filled)
    again[place[np.unique(mixed[place], return_index=True)[1]]] = False
    again &= filled

    by_text = lambda flags: np.bincount(line_text, flags, rows).astype(np.int64) if len(line_text) else np.zeros(rows, np.int64)
    counts = {
        "n_words": np.diff(first), "word_chars": total(_WORD[data] & ~_LATER[data], bounds),
        "n_symbols": total(_SYMBOL[data], bounds), "n_dup_lines": by_text(again),
        "n_repeat_words": total(repeated, first),
    }
    # The make-up of lines, from the share of their characters and words.
    chars = np.maximum(total(_WORD[data] & ~_LATER[data], line_at), 1)
    part = lambda flags: total(flags[data], line_at) / chars
    number = np.maximum(words, 1)
    same = np.zeros(len(keys), bool)
    same[1:] = keys[1:] == keys[:-1]
    word_line = np.repeat(np.arange(len(words)), words)
    distinct = np.bincount(word_line[np.unique(
        keys ^ (word_line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]],
        minlength=len(words)) if len(keys) else words
    features = np.stack([
        np.ones(len(words)), np.log1p(words) / 4, np.sqrt(part(_SYMBOL)), np.sqrt(part(_CODE_SIGN)),
        np.sqrt(part(_DIGIT)), part(_CAPITAL), np.sqrt(part(_STOP)), np.log1p(chars / number) / 2,
        total(same, line_word) / number, 1 - distinct / number, again], axis=1)[filled]
    return counts, (features, words[filled], np.searchsorted(line_text[filled], np.arange(rows + 1)))


class LineModel:
    """A conditional random field with the labels 0 (boilerplate) and 1 (content).

    ``weights`` give the advantage of content over boilerplate for a line's
    features; ``switch`` the score of each pair of successive labels.
    """

    def __init__(self, weights: np.ndarray, switch: np.ndarray):
        self.weights, self.switch = weights, switch

    def label(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Viterbi labels of all lines; ``first`` has where each text begins."""
        scores = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.switch.tolist()
        labels = np.zeros(len(scores), bool)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if begin == end:
                continue
            bad, good, steps = 0.0, scores[begin], []
            for score in scores[begin + 1:end]:
                from_good0, from_good1 = good + to0 > bad + stay0, good + stay1 >= bad + to1
                steps.append((from_good0, from_good1))
                bad, good = (good + to0 if from_good0 else bad + stay0,
                             (good + stay1 if from_good1 else bad + to1) + score)
            state = good >= bad
            for i in range(end - 1, begin - 1, -1):
                labels[i] = state
                if i > begin:
                    state = steps[i - begin - 1][state]
        return labels


def _fit(features: np.ndarray, labels: np.ndarray, pieces: list[tuple[int, int]],
         weights: np.ndarray, steps: int = 200) -> LineModel:
    """Maximum likelihood by Adam; ``weights`` has the weight of each piece."""
    longest = max(end - begin for begin, end in pieces)
    at = np.array([[begin + i if begin + i < end else -1 for i in range(longest)] for begin, end in pieces])
    real = at >= 0
    x, y = features[at] * real[..., None], labels[at] * real
    theta, mean, spread = np.zeros(features.shape[1] + 4), 0.0, 0.0
    pair_real = real[:, 1:] * weights[:, None]
    seen = np.array([[(pair_real * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    norm = weights.sum() * longest / 4
    for step in range(1, steps + 1):
        switch, score = theta[-4:].reshape(2, 2), x @ theta[:-4]
        emit = np.stack([np.zeros_like(score), score], axis=2)
        forward, back = [emit[:, 0]], [np.zeros((len(at), 2))]
        for i in range(1, longest):
            now = np.logaddexp.reduce(forward[-1][:, :, None] + switch, axis=1) + emit[:, i]
            forward.append(np.where(real[:, i, None], now, forward[-1]))
        for i in range(longest - 1, 0, -1):
            now = np.logaddexp.reduce(switch + (emit[:, i] + back[-1])[:, None], axis=2)
            back.append(np.where(real[:, i, None], now, back[-1]))
        back = back[::-1]
        partition = np.logaddexp.reduce(forward[-1], axis=1)
        content = np.stack([np.exp(f[:, 1] + b[:, 1] - partition) for f, b in zip(forward, back)], axis=1)
        gradient = np.einsum("ptk,pt->k", x, (y - content) * real * weights[:, None])
        pairs = sum((np.exp(forward[i][:, :, None] + switch + (emit[:, i + 1] + back[i + 1])[:, None]
                            - partition[:, None, None]) * pair_real[:, i, None, None]).sum(axis=0)
                    for i in range(longest - 1)) if longest > 1 else np.zeros((2, 2))
        gradient = np.concatenate([gradient, (seen - pairs).ravel()]) / norm - 1e-3 * theta
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, *, sample_per_class: int = SAMPLE_PER_CLASS) -> LineModel | None:
    """The line model from documents labelled good (quality 1) or bad (0).

    Labels are per document, so lines get theirs in two steps: first all lines
    of a bad document count as boilerplate; then those that a line-wise fit
    takes for content are set right. Without labels of both kinds there is no model.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("quality = 1").orderBy(*order).limit(sample_per_class).union(
        known.where("quality = 0").orderBy(*order).limit(sample_per_class))

    def lines(batches):
        for batch in batches:
            quality, at = batch.column("quality").to_pylist(), 0
            for data, bounds in text_groups(batch.column("text")):
                features, _, first = measure(data, bounds)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(quality[at:at + len(bounds) - 1], pa.int32()),
                     pa.array([features[a:b].ravel() for a, b in zip(first[:-1], first[1:])],
                              pa.list_(pa.float64()))], ["quality", "features"])
                at += len(bounds) - 1

    # At most 2 * sample_per_class short rows are broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(F.col("quality").cast("int").alias("quality"), "text")
            .mapInArrow(lines, "quality int, features array<double>").where(F.size("features") > 0).collect())
    if len({r["quality"] for r in rows}) < 2:
        return None
    blocks = [np.array(r["features"]).reshape(-1, len(FEATURES)) for r in rows]
    features = np.concatenate(blocks)
    quality = np.repeat([r["quality"] for r in rows], [len(b) for b in blocks])
    ends = np.cumsum([len(b) for b in blocks])
    pieces = [(i, min(i + _PIECE, end)) for end, b in zip(ends, blocks) for i in range(end - len(b), end, _PIECE)]
    balance = np.where(quality == 1, 0.5 / (quality == 1).mean(), 0.5 / (quality == 0).mean())
    single = _fit(features, quality, [(i, i + 1) for i in range(len(features))], balance)
    refined = np.where((quality == 0) & (features @ single.weights <= 0), 0, 1)
    return _fit(features, refined, pieces, np.ones(len(pieces)))


QUALITY = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
           "n_repeat_words:bigint,content_words:bigint>")


def measure_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """``docs`` with a column ``quality``: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, and content_words, the words in content lines.

    Words are runs without ASCII white space; a missing text has none. Without a
    model every line is content. A column ``quality`` of the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(QUALITY)
    def assess(text: pa.Array) -> pa.Array:
        columns = {name: [np.zeros(0, np.int64)] for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words")}
        for data, bounds in text_groups(text):
            counts, (features, words, first) = measure(data, bounds)
            if shared.value is not None:
                words = words * shared.value.label(features, first)
            sums = np.concatenate([[0], np.cumsum(words)])[first]
            for name, values in {**counts, "content_words": np.diff(sums)}.items():
                columns[name].append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(v).astype(np.int64)) for v in columns.values()],
                                          list(columns))

    return docs.withColumn("quality", assess.asNondeterministic()("text"))


def quality_report(docs: DataFrame, labels: DataFrame, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """One row per document: the counts, base_failed (too short or too
    repetitive) and kept (neither that nor mostly boilerplate)."""
    q = lambda name: F.col(f"quality.{name}")
    failed = (q("n_words") < MIN_WORDS) | (100 * q("n_repeat_words") > MAX_REPEATED_PERCENT * q("n_words"))
    return measure_quality(docs.select("doc_id", "text"), train(docs, labels)).select(
        "doc_id", *(q(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (q("content_words") >= min_content_share * q("n_words"))).alias("kept"))
