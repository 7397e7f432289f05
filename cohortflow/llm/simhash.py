"""Near-duplicate documents by SimHash, with an exact search of the Hamming ball.

Two fingerprints that differ in at most ``distance`` bits share a variant: a
number within half that distance of both. So every fingerprint emits all its
variants, equal variants meet, and each meeting is a link. The variants of one
fingerprint run into thousands; they are therefore shuffled by region (some
bits of the variant): a fingerprint is sent once to each region that one of its
variants falls into, and the region's task writes out those variants.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.components import connected_components
from cohortflow.llm.shared import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BITS = 64
# Variants that a region holds on average; sets the number of regions.
REGION_VARIANTS = 2_000_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words \
        else [b" ".join(found)]
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    # Bits of each hash from the lowest up, counted over pieces of the text.
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, *also: str) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed bigint,
    after the columns ``also``."""

    @F.arrow_udf("bigint")
    def simhash(text: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in text], np.uint64).view(np.int64))

    return docs.select(*also, "doc_id", simhash("text").alias("fingerprint"))


def _flips(bits: list[int], most: int) -> list[int]:
    """All numbers with at most ``most`` bits set, out of ``bits``."""
    return [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def _region_links(prints: np.ndarray, region: int, region_bits: int, radius: int) -> tuple:
    """Links between fingerprints that share a variant in one region, reduced to
    a star around the lowest fingerprint of each connected group."""
    mask = np.uint64((1 << region_bits) - 1)
    spent = np.bitwise_count((prints ^ np.uint64(region)) & mask)
    rest = list(range(region_bits, BITS))
    variants, origin = [], []
    for used in range(radius + 1):
        own = np.flatnonzero(spent == used)
        base = (prints[own] & ~mask) | np.uint64(region)
        flips = np.array(_flips(rest, radius - used), np.uint64)
        variants.append((base[:, None] ^ flips).ravel())
        origin.append(np.repeat(own, len(flips)))
    variants, origin = np.concatenate(variants), np.concatenate(origin)
    order = np.argsort(variants)
    variants, origin = variants[order], origin[order]
    meet = np.flatnonzero(variants[1:] == variants[:-1])
    # Neighbours in a run of equal variants; the run as a whole stays connected.
    pairs = np.unique(origin[meet] * len(prints) + origin[meet + 1])
    a, b = pairs // max(1, len(prints)), pairs % max(1, len(prints))
    close = np.bitwise_count(prints[a] ^ prints[b]) <= 2 * radius
    a, b = a[close], b[close]
    lowest = np.arange(len(prints))
    while True:
        low = np.minimum(lowest[a], lowest[b])
        if (low == lowest[a]).all() and (low == lowest[b]).all():
            break
        for side in (a, b):
            np.minimum.at(lowest, lowest[side], low)
            np.minimum.at(lowest, side, low)
        lowest = lowest[lowest]
    linked = np.flatnonzero(lowest != np.arange(len(prints)))
    return prints[lowest[linked]], prints[linked]


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct values in a column ``fingerprint``. Chains of links
    connect exactly the fingerprints that chains of close pairs do. ``distance``
    must be even, so that both sides of a pair can meet halfway.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    radius = distance // 2
    variants = sum(math.comb(BITS, k) for k in range(radius + 1))
    regions = max(1, prints.count() * variants / REGION_VARIANTS)
    region_bits = min(BITS // 2, math.ceil(math.log2(regions)))
    flips = F.array(*(F.lit(f).cast("bigint") for f in _flips(list(range(region_bits)), radius)))
    own = F.col("fingerprint").bitwiseAND(F.lit((1 << region_bits) - 1))
    spread = prints.select("fingerprint", own.alias("own"), F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("own").bitwiseXOR(F.col("flip")).alias("region"))

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = np.sort(table["fingerprint"].to_numpy().view(np.uint64))
        a, b = _region_links(found, key[0].as_py(), region_bits, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return spread.groupBy("region").applyInArrow(search, "a bigint, b bigint")


def _grouped(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """(fingerprint, doc_id, component, component_id) of every row; the component
    is a number that also tells groups without any doc_id apart."""
    found = written(fingerprints(docs, words), "fingerprints")
    groups = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    linked = connected_components(link_fingerprints(groups.select("fingerprint"), distance))
    linked = linked.withColumnRenamed("node", "fingerprint")
    groups = groups.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = groups.join(names, "component").select("fingerprint", "component", "component_id")
    return found.join(names, "fingerprint")


def near_duplicates(docs: DataFrame, *, words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document with its fingerprint and the group of near copies it is in.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id that can be reached over
    fingerprints at most ``distance`` bits apart. Texts without words, missing
    ones included, have fingerprint zero and are linked like any other. Rows
    without a doc_id are linked too; their group is named after the others, or
    has no name.
    """
    return _grouped(docs, words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, *, words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near copies: one with the smallest
    doc_id, or without any if the whole group has none."""
    grouped = written(_grouped(docs, words, distance), "groups")
    ids = grouped.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.first("component_id").alias("component_id")).withColumnRenamed("doc_id", "kept_id")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id"))
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    kept = whole.join(ids.where("n = 1 and kept_id = component_id").select("kept_id"),
                      F.col("doc_id") == F.col("kept_id"), "left_semi").select("row.*")
    shared = ids.where("n > 1 or kept_id is null").select("kept_id")
    if shared.isEmpty():
        return kept
    # An id that several rows have, or none, does not name a row: their texts tell the group.
    rows = whole.join(shared, same, "left_semi")
    rows = fingerprints(rows, words, "row").dropDuplicates(["doc_id", "fingerprint"])
    named = grouped.select("fingerprint", "component", "component_id").distinct()
    rows = rows.join(named, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return kept.union(rows.dropDuplicates(["component"]).select("row.*"))
