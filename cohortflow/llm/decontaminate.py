"""Benchmark decontamination: find the passages of test items in documents.

Documents are searched in shards. A shard's words that occur in some test item
form a word-level suffix array; every suffix of every test item is then looked
up by binary search, one word deeper at a time, which yields all places that
share its first words and the length of the longest verbatim match. Words
outside the test vocabulary end a match, so they are left out of the array.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import LOWER, find_words, text_groups, word_keys, written

# Consecutive words that count as a leak; a shorter item counts as a whole.
WINDOW = 10
# Test items are searched in blocks of about this many bytes of text, each
# small enough to be sent to every executor.
BLOCK_BYTES = 16 << 20

# Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

OVERLAP = ("struct<n_words:bigint,n_hit:bigint,longest:bigint,"
           "hits:array<bigint>,items:array<string>>")


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, first = find_words(data, bounds, WORD_BYTES)
    return word_keys(data, starts, ends), first


class Passages:
    """The words of a block of test items, and where a match may begin."""

    def __init__(self, items: list[tuple[str, list[str]]], window: int):
        self.names = [names for _, names in items]
        keys, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for data, bounds in text_groups(pa.array([text for text, _ in items], pa.string())):
            found, first = _words(data, bounds)
            keys.append(found)
            lengths.append(np.diff(first))
        keys, lengths = np.concatenate(keys), np.concatenate(lengths)
        self.vocabulary = np.unique(keys)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        # One sequence of word numbers, with a zero after each item.
        place = np.arange(len(keys)) + owner
        self.words = np.zeros(len(keys) + len(lengths), np.int64)
        self.words[place] = np.searchsorted(self.vocabulary, keys) + 1
        left = np.cumsum(lengths)[owner] - np.arange(len(keys))
        size = np.minimum(lengths, window)[owner]
        begins = left >= size
        self.start, self.size, self.item = place[begins], size[begins], owner[begins]


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all nonzero words, ordered by the ``depth`` words from there on.

    Doubles the number of words compared in each step.
    """
    places = np.flatnonzero(words)
    rank, compared = words.astype(np.int64), 1
    order = places[np.argsort(rank[places], kind="stable")]
    while compared < depth and len(places):
        beyond = np.zeros_like(rank)
        beyond[:-compared] = rank[compared:]
        key = rank[places] * (int(rank.max()) + 1) + beyond[places]
        by_key = np.argsort(key, kind="stable")
        order, key = places[by_key], key[by_key]
        rank[order] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]))
        if rank[order[-1]] == len(order):
            break
        compared *= 2
    return order


def _bound(text, order, low, high, depth, word, after):
    """First index in [low, high) whose word at ``depth`` is not below ``word``,
    or, with ``after``, is above it."""
    low, high = low.copy(), high.copy()
    while (live := np.flatnonzero(low < high)).size:
        middle = (low[live] + high[live]) // 2
        there = text[order[middle] + depth]
        below = there <= word[live] if after else there < word[live]
        low[live[below]] = middle[below] + 1
        high[live[~below]] = middle[~below]
    return low


def _spread(low, high):
    """All indices of the ranges [low, high), and the range that each is from."""
    count = high - low
    owner = np.repeat(np.arange(len(low)), count)
    return np.arange(len(owner)) - (np.cumsum(count) - count)[owner] + low[owner], owner


def search_shard(keys: np.ndarray, first: np.ndarray,
                 tests: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place of the shard where a test item's window occurs, with the
    length of the longest match from there and the item."""
    none = np.zeros(0, np.int64)
    if not len(keys) or not len(tests.start):
        return none, none, none
    number = np.searchsorted(tests.vocabulary, keys)
    number[number == len(tests.vocabulary)] = 0
    number = np.where(tests.vocabulary[number] == keys, number + 1, 0)
    # Runs of known words within one text that are long enough for a window.
    known = number > 0
    edge = np.zeros(len(keys) + 1, bool)
    edge[first] = True
    before, after = np.zeros_like(known), np.zeros_like(known)
    before[1:], after[:-1] = known[:-1], known[1:]
    begin = np.flatnonzero(known & (~before | edge[:-1]))
    length = np.flatnonzero(known & (~after | edge[1:])) + 1 - begin
    long = length >= tests.size.min()
    begin, length = begin[long], length[long]
    if not len(begin):
        return none, none, none
    place, run = _spread(begin, begin + length + 1)
    text = number[np.minimum(place, len(keys) - 1)]
    text[np.cumsum(length + 1) - 1] = 0
    order = suffix_array(text, int(min(length.max(), tests.words.size)))

    suffix = np.arange(len(tests.start))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    found, depth = [], 0
    while len(suffix):
        word = tests.words[tests.start[suffix] + depth]
        low, high = (_bound(text, order, low, high, depth, word, after) for after in (False, True))
        depth += 1
        live = (low < high) & (word > 0)
        suffix, low, high = suffix[live], low[live], high[live]
        if (full := tests.size[suffix] <= depth).any():
            index, owner = _spread(low[full], high[full])
            found.append((place[order[index]], np.full(len(index), depth), suffix[full][owner]))
    if not found:
        return none, none, none
    at, matched, suffix = map(np.concatenate, zip(*found))
    # The deepest match of each place and suffix is the last one found.
    pair = at * len(tests.start) + suffix
    _, last = np.unique(pair[::-1], return_index=True)
    last = len(pair) - 1 - last
    return at[last], matched[last], suffix[last]


def _overlap(texts: pa.Array, earlier: pa.Array, tests: Passages) -> pa.Array:
    out = []
    earlier = earlier.to_pylist()
    for data, bounds in text_groups(texts):
        keys, first = _words(data, bounds)
        at, matched, suffix = search_shard(keys, first, tests)
        row = np.searchsorted(first, at, "right") - 1
        by_row = {}
        for i, r in enumerate(row.tolist()):
            by_row.setdefault(r, []).append(i)
        for r in range(len(bounds) - 1):
            old, own = earlier[len(out)], by_row.get(r)
            n_words = int(first[r + 1] - first[r])
            if own is None:
                out.append(old or (n_words, 0, 0, [], []))
                continue
            # hits: start, end, start, end ... of the covered words.
            hit = np.zeros(n_words + 1, np.int64)
            begin = at[own] - first[r]
            np.add.at(hit, begin, 1)
            np.add.at(hit, begin + tests.size[suffix[own]], -1)
            hits = np.cumsum(hit) > 0
            items = {name for i in np.unique(tests.item[suffix[own]]) for name in tests.names[i]}
            longest = int(matched[own].max())
            if old:
                for begin, end in zip(old["hits"][::2], old["hits"][1::2]):
                    hits[begin:end] = True
                items |= set(old["items"])
                longest = max(longest, old["longest"])
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hits]).astype(np.int8)))
            out.append((n_words, int(hits.sum()), longest, edges.tolist(), sorted(items)))
    names = ("n_words", "n_hit", "longest", "hits", "items")
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()),
                      ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
    return pa.array([x if isinstance(x, dict) else dict(zip(names, x)) for x in out], kind)


def _search(shared: Broadcast):
    @F.arrow_udf(OVERLAP)
    def search(text: pa.Array, earlier: pa.Array) -> pa.Array:
        return _overlap(text, earlier, shared.value)

    return search.asNondeterministic()


def mark_overlap(docs: DataFrame, tests: DataFrame, *, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``overlap`` on the passages shared with test items.

    ``docs`` needs ``text``, ``tests`` needs ``item_id`` and ``text``; other
    columns pass through, and a column ``overlap`` is replaced. ``overlap``
    holds n_words; n_hit, the words inside a shared window of ``window`` words;
    longest, the words of the longest verbatim match; hits, the start and end
    of each covered stretch, in words; and items, the ids of the items found.

    A missing or empty text has no words. Equal test items are searched once
    and reported under each of their ids; an item without an id still marks
    words but cannot be named. Without test items nothing is marked.
    """
    items = (tests.where(F.col("text").isNotNull())
             .groupBy("text").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    docs = docs.withColumn("overlap", F.lit(None).cast(OVERLAP))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            Passages([(r["text"], r["ids"]) for r in rows], window))

        docs = docs.withColumn("overlap", _search(shared)("text", "overlap"))
        if block < blocks - 1:
            docs = written(docs, "overlap")
    return docs


def drop_contaminated(docs: DataFrame, tests: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a passage of a test item."""
    return (mark_overlap(docs.select(F.struct("*").alias("row"), "text"), tests, **options)
            .where("overlap.n_hit = 0").select("row.*"))


def overlap_report(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """One row per document: how much of it is shared with test items."""
    items = F.col("overlap.items")
    return mark_overlap(docs.select("doc_id", "text"), tests).select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        F.col("overlap.longest").alias("longest_match"))
