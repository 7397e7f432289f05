"""Token counts of documents without writing their tokens.

A text falls into pieces that the tokenizer treats one by one, so its count is the
sum of theirs. The lengths of frequent pieces, taken from a sample of documents,
are broadcast as a small hash table; each worker encodes every other piece once and
remembers its length. Texts are counted where they lie: no piece is shuffled. The
sample affects only how many pieces a worker encodes, never a count.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from cohortflow.llm.pieces import TABLE_BITS, cut_points, load_tokenizer, look_up
from cohortflow.llm.shared import KeyTable, kept, sampled_texts, text_groups, word_keys

# Documents that frequent pieces are taken from, and slots of the broadcast table
# as a power of two (12 bytes each).
SAMPLE_DOCUMENTS = 1000
FREQUENT_BITS = 16
MAX_TOKENS = 2048


class PieceCounter:
    """Counts tokens with a worker's own table of piece lengths."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        self.seen = KeyTable(TABLE_BITS)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist())]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, found), np.int32, len(found))

    def lengths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many tokens each piece has."""
        return look_up(self.seen, data, starts, ends, self._encode)

    def count(self, texts: pa.Array, frequent: KeyTable) -> np.ndarray:
        """How many tokens each text has; a missing text has none."""
        counts = [np.zeros(0, np.int64)]
        for data, bounds in text_groups(texts):
            places = np.flatnonzero(cut_points(data, bounds))
            starts, ends = places[:-1], places[1:]
            lengths, known = frequent.get(word_keys(data, starts, ends))
            rare = np.flatnonzero(~known)
            lengths[rare] = self.lengths(data, starts[rare], ends[rare])
            sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            found = np.diff(sums[np.searchsorted(places, bounds)])
            raw = data.tobytes()
            if any(token in raw for token in self.added):
                # An added token may hold places where texts are cut.
                for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    if any(token in raw[a:b] for token in self.added):
                        found[i] = len(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False))
            counts.append(found)
        return np.concatenate(counts)


def piece_counter(definition: str) -> PieceCounter:
    """The counter of a tokenizer's JSON definition, kept by the worker."""
    return kept((PieceCounter, definition), lambda: PieceCounter(load_tokenizer(definition)))


def frequent_pieces(docs: DataFrame, definition: Broadcast) -> KeyTable:
    """The token counts of pieces that are frequent in a bounded sample of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(definition.value)
        keys, lengths, times = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            for data, bounds in text_groups(batch.column(0)):
                places = np.flatnonzero(cut_points(data, bounds))
                found = counter.lengths(data, places[:-1], places[1:])
                every = np.concatenate([keys, word_keys(data, places[:-1], places[1:])])
                weights = np.concatenate([times, np.ones(len(found), np.int64)])
                keys, first, place = np.unique(every, return_index=True, return_inverse=True)
                lengths = np.concatenate([lengths, found])[first]
                times = np.bincount(place, weights).astype(np.int64)
                # Many more pieces than fit the table; the rarest go.
                kept = np.argsort(times)[-(4 << FREQUENT_BITS):]
                keys, lengths, times = keys[kept], lengths[kept], times[kept]
        order = np.argsort(times, kind="stable")
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[order].tobytes()]), pa.array([lengths[order].tobytes()])], ["keys", "lengths"])

    table = KeyTable(FREQUENT_BITS)
    for row in sampled_texts(docs, SAMPLE_DOCUMENTS).mapInArrow(count, "keys binary, lengths binary").collect():
        # Of pieces with the same slot, the last and most frequent stays.
        table.put(np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["lengths"], np.int32))
    return table


def token_counter(docs: DataFrame, tokenizer_file: str) -> Callable[[str], Column]:
    """A function that counts the tokens of a text column of ``docs`` (doc_id, text)."""
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    frequent = context.broadcast(frequent_pieces(docs.select("doc_id", "text"), definition))

    @F.arrow_udf(LongType())
    def n_tokens(text: pa.Array) -> pa.Array:
        return pa.array(piece_counter(definition.value).count(text, frequent.value))

    return n_tokens


def token_counts(docs: DataFrame, tokenizer_file: str | None = None, *,
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """The size of each document's text in a tokenizer's tokens.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_bytes (of the text
    as UTF-8), n_tokens, and over_limit, whether these are more than ``max_tokens``.
    No begin, end or padding tokens are counted and nothing is cut off; added
    tokens that a text spells out count as the tokenizer reads them. A missing text
    counts as an empty one. Repeated rows and rows without a doc_id stay; other
    columns are ignored. ``tokenizer_file`` is a JSON definition whose tokens never
    reach across the start of a word, by default word_bpe_49k.json in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_tokens = token_counter(docs, path)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                       n_tokens("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > max_tokens)
