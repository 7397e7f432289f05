"""Helpers that several corpus operations use: words of a text column as NumPy
arrays, and intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import scratch_path

# Texts are handled in groups of about this many bytes, which bounds the
# memory of a task; a longer text forms a group of its own.
GROUP_BYTES = 1 << 20

# Bytes as they are, with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_FACTOR = 0x9E3779B97F4A7C15


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table below the shared checkpoint folder.

    Cuts the lineage: later reads, and tasks repeated after the loss of an
    executor, start from the files.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, by checksum of the id; models never
    learn from them. A missing id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def sampled_texts(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` texts of ``docs`` that are not empty, picked by a hash of
    their doc_id, in one partition."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` ids are broadcast.
    return docs.where("text != ''").join(F.broadcast(picked.distinct()), "doc_id").select("text").limit(most)


def text_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of successive texts: (UTF-8 bytes, start of each text and the end).

    Missing texts count as empty.
    """
    if not len(texts):
        return
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray,
               is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs of word bytes, and for each text the
    index of its first word (with the total at the end)."""
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        powers = np.full(size, factor, np.uint64)
        powers[:1] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each word's bytes: equal words have equal keys, and
    different ones differ but for a chance of about 2**-64."""
    size = max(GROUP_BYTES, 1 << int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    keys = (sums[ends] - sums[starts]) * inverse[starts]
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key``. A worker keeps the last such object
    alone, so the tables of one operation are gone before the next fills its own."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class KeyTable:
    """A number for each 64-bit key. Every key has one slot; a new key takes it over,
    so the table never grows and may forget."""

    def __init__(self, bits: int):
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys & np.uint64(len(self.keys) - 1)

    def put(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        slots = self._slots(keys)
        self.keys[slots], self.numbers[slots] = keys, numbers

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key, and where it is known."""
        slots = self._slots(keys)
        return self.numbers[slots], self.keys[slots] == keys
