"""Grouping words that differ by one letter, and finding each one's usual spelling.

A word is taken as a vector that counts its letters. One letter inserted, deleted or
replaced changes the vector by at most one count up and one down, so the near words
of a word lie in a small box around its vector. Words of each length form a k-d tree
over these vectors. Its upper levels, from a sample of words, deal out the words to
tasks; each task builds the tree of its part. A search skips every branch whose box is
out of reach, and compares the order of the letters only for what is left. Words travel
with their counts, and each part returns one row for a word, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import LOWER, text_groups, word_keys, written

MIN_LETTERS, MIN_COUNT = 6, 5
# How many times as frequent the usual spelling must be.
TIMES = 5
# Words whose vectors the upper levels of the trees are built from, and words that
# one part holds on average.
SAMPLE_WORDS = 100_000
PART_WORDS = 10_000
LEAF_WORDS = 32
# Pairs whose letters are compared at once.
PAIRS_AT_ONCE = 1 << 18

# Dimension of each letter: a-z have their own, U+00C0-00FF share six.
_DIMENSIONS = 32
_FOLD = np.arange(256) % 6 + 26
_FOLD[97:123] = np.arange(26)

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(65, 91), *range(97, 123), 0xC3]] = True


def count_words(docs: DataFrame, *, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of every frequent word of all texts.

    Words are longest runs of A-Z, a-z and U+00C0-00FF, with A-Z in lower case, of at
    least ``min_letters``; ``n`` is how often each occurs, at least ``min_count``.
    Missing texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, bounds in text_groups(batch.column(0)):
                data = LOWER[data]
                # U+00C0-00FF are the byte C3 and one more.
                inside = np.concatenate([[False], _WORD_BYTE[data], [False]])
                second = np.flatnonzero(data == 0xC3) + 2
                inside[second] = True
                cut = np.zeros(len(data) + 1, bool)
                cut[bounds] = True
                starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
                ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
                letters = ends - starts
                if len(second):
                    wide = np.cumsum(np.concatenate([[False], data == 0xC3]))
                    letters = letters - (wide[ends] - wide[starts])
                long = letters >= min_letters
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(word_keys(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_rows(words: list[str], length: int) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each row holds the letters of each dimension."""
    counts = np.zeros((len(letters), _DIMENSIONS), np.int32)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, _FOLD[column]] += 1
    return counts


def build_tree(counts: np.ndarray, most: float):
    """A k-d tree over the rows of ``counts``: either (dimension, limit, tree of rows
    up to the limit, tree of the others), or a leaf, the array of its rows' numbers.
    A leaf holds at most ``most`` rows unless they are all equal."""

    def grow(rows: np.ndarray):
        part = counts[rows]
        if len(rows) <= most or not (part != part[0]).any():
            return rows
        dimension = int(part.var(axis=0).argmax())
        values = part[:, dimension]
        limit = int(np.median(values))
        if limit == values.max():
            limit -= 1
        low = values <= limit
        return dimension, limit, grow(rows[low]), grow(rows[~low])

    return grow(np.arange(len(counts)))


def search(tree, counts: np.ndarray, up: int, down: int) -> Iterator[tuple]:
    """(leaf, numbers of the rows of ``counts`` that reach it): those from which some
    point of the leaf's box lies at most ``up`` counts up and ``down`` counts down."""
    stack = [(tree, np.arange(len(counts)), np.zeros(len(counts), np.int32), np.zeros(len(counts), np.int32), {})]
    while stack:
        node, rows, above, below, box = stack.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        dimension, limit, low, high = node
        least, most = box.get(dimension, (0, np.iinfo(np.int32).max))
        values = counts[rows, dimension]
        # Counts up to the box's new lower bound, or down to its new upper bound.
        rise = above + np.maximum(limit + 1 - values, 0) - np.maximum(least - values, 0)
        fall = below + np.maximum(values - limit, 0) - np.maximum(values - most, 0)
        for child, kept, a, b, bounds in ((low, fall <= down, above, fall, (least, limit)),
                                          (high, rise <= up, rise, below, (limit + 1, most))):
            stack.append((child, rows[kept], a[kept], b[kept], box | {dimension: bounds}))


def _signs(counts: np.ndarray) -> np.ndarray:
    """64 bits for each row: which letters it has, and which twice."""
    powers = np.uint64(1) << np.arange(_DIMENSIONS, dtype=np.uint64)
    return ((counts > 0) @ powers) | (((counts > 1) @ powers) << np.uint64(_DIMENSIONS))


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes the same row of ``b`` by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    same = np.ones((len(a), a.shape[1] + 1), np.int8)
    # Letters that agree from the front, then from the back.
    same[:, 1:] = np.logical_and.accumulate(a == b[:, :-1], axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same[:, 1:].sum(axis=1) + behind >= a.shape[1]


def near_words(letters: np.ndarray, tree, signs: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """(query, word) numbers of all words one edit away from each query; the words
    are rows of ``letters``, with their tree and signs."""
    counts = letter_counts(queries)
    query_signs = _signs(counts)
    longer = letters.shape[1] - queries.shape[1]
    pairs: list[tuple] = []
    size = 0

    def checked() -> tuple:
        q, w = (np.concatenate(side) for side in zip(*pairs))
        near = _one_edit(queries[q], letters[w])
        return q[near], w[near]

    for leaf, rows in search(tree, counts, int(longer >= 0), int(longer <= 0)):
        step = max(1, PAIRS_AT_ONCE // len(leaf))
        for i in range(0, len(rows), step):
            part = rows[i:i + step]
            q, w = np.nonzero(np.bitwise_count(query_signs[part, None] ^ signs[leaf]) <= 2)
            pairs.append((part[q], leaf[w]))
            size += len(q)
            if size * max(1, queries.shape[1] // 16) >= PAIRS_AT_ONCE:
                yield checked()
                pairs, size = [], 0
    if size:
        yield checked()


def _spread(words: DataFrame) -> DataFrame:
    """Every word in each part that may hold near words of it: (length, part) of the
    part, word, n, and whether the part is the word's own."""
    session = words.sparkSession
    total = words.count()
    sample = words.orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).select("word").toArrow()["word"].to_pylist()
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    share = len(sample) / max(1, total)

    def numbered(node, numbers: Iterator[int]):
        if isinstance(node, tuple):
            return *node[:2], numbered(node[2], numbers), numbered(node[3], numbers)
        return next(numbers)

    trees = session.sparkContext.broadcast({
        length: numbered(build_tree(letter_counts(letter_rows(found, length)), max(1, PART_WORDS * share)),
                         iter(range(len(found))))
        for length, found in by_length.items()})

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            found = []
            for length in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == length)
                counts = letter_counts(letter_rows([words[i] for i in own.tolist()], length))
                for other in (length - 1, length, length + 1):
                    tree = trees.value.get(other, 0)
                    homes = np.zeros(len(own), np.int64)
                    for part, rows in search(tree, counts, 0, 0) if other == length else ():
                        homes[rows] = part
                    for part, rows in search(tree, counts, int(other >= length), int(other <= length)):
                        at_home = (homes[rows] == part) & (other == length)
                        found.append((np.full(len(rows), other), np.full(len(rows), part), own[rows], at_home))
            if found:
                lengths, parts, rows, at_home = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lengths), pa.array(parts), batch.column(0).take(pa.array(rows)),
                     batch.column(1).take(pa.array(rows)), pa.array(at_home)], ["length", "part", "word", "n", "own"])

    return words.mapInArrow(spread, "length bigint, part bigint, word string, n bigint, own boolean")


def _near_in_part(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For each word of ``table``, how many words of this part are near, and the most
    frequent of them."""
    length = key[0].as_py()
    held = table.filter(table["own"])
    words, n = held["word"].to_pylist(), held["n"].to_numpy()
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])
    out = [schema.empty_table()]
    if not words:
        return out[0]
    letters = letter_rows(words, length)
    counts = letter_counts(letters)
    tree, signs = build_tree(counts, LEAF_WORDS), _signs(counts)
    # Place of each word by falling frequency, then in code-point order.
    place = np.empty(len(words), np.int64)
    place[np.lexsort((np.array([w.encode("latin-1") for w in words]), -n))] = np.arange(len(words))
    by_place = np.argsort(place)
    asking = table["word"].to_pylist()
    sizes = np.fromiter(map(len, asking), np.int64, len(asking))
    for size in (length - 1, length, length + 1):
        own = np.flatnonzero(sizes == size)
        if not len(own):
            continue
        queries = letter_rows([asking[i] for i in own.tolist()], size)
        n_near, first = np.zeros(len(own), np.int64), np.full(len(own), len(words))
        for q, w in near_words(letters, tree, signs, queries):
            n_near += np.bincount(q, minlength=len(own))
            np.minimum.at(first, q, place[w])
        some = np.flatnonzero(n_near)
        best = by_place[first[some]]
        out.append(pa.table({"word": table["word"].combine_chunks().take(pa.array(own[some])),
                             "n_near": n_near[some], "near_n": n[best], "near": pa.array([words[i] for i in best.tolist()], pa.string())}))
    return pa.concat_tables(out)


def _follow(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) leads over chains of at
    most ``most`` forms. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1, most)))):
        roots = written(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, *, times: float = TIMES) -> DataFrame:
    """The usual spelling of each word, among words one edit away.

    ``words`` has different ones in ``word``, made of a-z and U+00C0-00FF, and their
    frequency in ``n``, above zero. Returns word, n, n_near (words that differ by
    exactly one inserted, deleted or replaced letter), form (the most frequent of them,
    of equal ones the first in code-point order, if it is at least ``times`` as frequent
    as the word; else null), form_n (its frequency) and root (the end of the chain of
    forms, the word itself if it has no form). ``times`` must be above one, so that
    chains end.
    """
    if times <= 1:
        raise ValueError("times must be above one")
    words = written(words.select("word", F.col("n").cast("bigint").alias("n")), "words")
    near = _spread(words).groupBy("length", "part").applyInArrow(
        _near_in_part, "word string, n_near bigint, near_n bigint, near string")
    found = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    found = written(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n")),
        "near-words")
    # Every form is ``times`` as frequent as the word before it.
    least, most = found.agg(F.min("n"), F.max("n")).first()
    steps = int(log(most / least, times)) + 1 if least else 1
    roots = _follow(found.where("form is not null"), steps)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
