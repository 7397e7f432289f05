"""Token ids of documents in compact binary files with access to single documents.

A token store is a Parquet table of blocks in ascending order of document id.
A block holds up to about ``BLOCK_BYTES`` of frames, one zstandard frame per
document, all compressed with one shared dictionary, and an index of where each
frame begins. A single short document is read by fetching its block's row and
decompressing one frame. The dictionary lies beside the blocks; each block
carries its hash, so frames are never read with another dictionary.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.pieces import PieceIds, cut_points, load_tokenizer
from cohortflow.llm.shared import kept, sampled_texts, text_groups
from cohortflow.session import scratch_path

END_ID = 2
BLOCK_BYTES = 1 << 20
# The dictionary is trained on the ids of so many documents, picked by a hash of
# their id. It only affects the size of the files.
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_BYTES = 64 << 10
# Token ids of each sampled document that the dictionary is trained on.
DICTIONARY_IDS = 8192

BLOCK = ("shard int, start bigint, tokens bigint, dictionary string, first_id bigint, last_id bigint, "
         "doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, frames binary")


class Encoder:
    """Encodes texts with a byte-level tokenizer; equal pieces are encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        self.pieces = PieceIds(tokenizer, self.dtype)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; a missing text is an empty one."""
        for data, bounds in text_groups(texts):
            places = np.flatnonzero(cut_points(data, bounds))
            ids, lengths = self.pieces.encode(data, places[:-1], places[1:])
            ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            ends = ends[np.searchsorted(places, bounds)].tolist()
            raw = data.tobytes()
            special = any(token in raw for token in self.added)
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                text = raw[bounds[i]:bounds[i + 1]] if special else b""
                # An added token changes how the white space before it is cut.
                if any(token in text for token in self.added):
                    yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.dtype)
                else:
                    yield ids[a:b]


def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer's JSON definition, kept by the worker."""
    return kept((Encoder, definition), lambda: Encoder(load_tokenizer(definition)))


def train_dictionary(docs: DataFrame, definition: Broadcast) -> bytes:
    """A zstandard dictionary from the first ids of a bounded sample of documents;
    empty if they are too few to train one."""
    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(definition.value).encode(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([i[:DICTIONARY_IDS].tobytes() for i in ids])], ["ids"])

    sample = sampled_texts(docs, DICTIONARY_DOCUMENTS).mapInArrow(beginnings, "ids binary").collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r["ids"]) for r in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` (doc_id, text) as a token store at ``path``.

    Each document ends with ``end_id``; a missing text is an empty one. Rows
    that repeat a doc_id stay separate documents, and rows without one come
    first. Other columns are not written.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    trained = train_dictionary(docs, definition)
    mark = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(mark, bytearray(trained))], "hash string, dictionary binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        press = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        end = np.array([end_id], coder.dtype).tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block():
            ends = np.cumsum([0, *map(len, frames)])
            row = {"shard": shard, "start": start, "tokens": sum(counts), "dictionary": mark,
                   "first_id": ids[0], "last_id": ids[-1], "doc_ids": ids, "n_tokens": counts,
                   "offsets": ends[:-1].tolist(), "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

        for batch in batches:
            for doc_id, encoded in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1))):
                ids.append(doc_id)
                counts.append(len(encoded) + 1)
                frames.append(press.compress(encoded.tobytes() + end))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    # The text's hash deals out rows that share an id or have none.
    order = "doc_id", F.xxhash64("text")
    (docs.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(pack, BLOCK).write.parquet(f"{path}/blocks"))


_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()),
    ("dictionary", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])


def _frames(batches: Iterator[pa.RecordBatch], trained: bytes, mark: str):
    """(block, number in the block, ids as stored) of every document."""
    unpack = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    for batch in batches:
        for block in batch.to_pylist():
            if block["dictionary"] != mark:
                raise ValueError("a block was written with another dictionary")
            offsets = [*block["offsets"], len(block["frames"])]
            documents = []
            for i, count in enumerate(block["n_tokens"]):
                data = unpack.decompress(block["frames"][offsets[i]:offsets[i + 1]])
                documents.append(np.frombuffer(data, f"<u{len(data) // count}"))
            yield block, documents


def _read(spark: SparkSession, path: str, schema: str, columns) -> DataFrame:
    """One row per document: its id, where it starts, its length and ``columns``
    of its token ids."""
    mark, trained = spark.read.parquet(f"{path}/dictionary").first()
    trained = bytes(trained)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard, of which there are as many as tasks that wrote.
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("size"))
    shards = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before"))

    def rows(batches):
        for block, documents in _frames(batches, trained, mark):
            counts = np.array(block["n_tokens"], np.int64)
            starts = block["start"] + np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array(counts),
                 columns(documents)], ["doc_id", "start", "n_tokens", "value"])

    return placed.select("start", "dictionary", "doc_ids", "n_tokens", "offsets", "frames") \
        .mapInArrow(rows, f"doc_id bigint, start bigint, n_tokens bigint, value {schema}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: doc_id, start (ids of all documents
    before it), n_tokens and the ids."""
    return _read(spark, path, "array<bigint>", lambda documents: pa.array(
        [ids.astype(np.int64) for ids in documents], pa.list_(pa.int64()))
    ).withColumnRenamed("value", "ids")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The token ids of one document; only its frame is decompressed."""
    mark, trained = spark.read.parquet(f"{path}/dictionary").first()
    position = F.array_position("doc_ids", F.lit(doc_id).cast("bigint"))
    found = (spark.read.parquet(f"{path}/blocks")
             .where((F.col("first_id").isNull() | (F.col("first_id") <= doc_id))
                    & (F.col("last_id") >= doc_id) & (position > 0))
             .select("dictionary", F.element_at("n_tokens", position.cast("int")).alias("count"),
                     F.expr(f"substring(frames, cast(offsets[array_position(doc_ids, {int(doc_id)}L) - 1] as int) + 1)")
                     .alias("frame")).first())
    if found is None:
        raise KeyError(doc_id)
    if found["dictionary"] != mark:
        raise ValueError("the block was written with another dictionary")
    unpack = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(bytes(trained)) if trained else None).decompressobj()
    data = unpack.decompress(bytes(found["frame"]))
    return np.frombuffer(data, f"<u{len(data) // found['count']}").tolist()


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as a token store on shared storage, read it back, and
    return each document's place, length and checksum of its token ids (as
    little-endian 32-bit integers)."""
    spark = docs.sparkSession
    path = scratch_path(spark, f"tokens-{os.urandom(8).hex()}")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return _read(spark, path, "bigint", lambda documents: pa.array(
        [zlib.crc32(ids.astype("<u4").tobytes()) for ids in documents], pa.int64())
    ).withColumnRenamed("value", "ids_crc32")
