"""Benchmark overlap, near copies and components against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm.components import connected_components
from cohortflow.llm.decontaminate import drop_contaminated, mark_overlap
from cohortflow.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates

DOCS = "doc_id bigint, text string, overlap string"


def overlap(spark, docs, items, **options):
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    rows = mark_overlap(spark.createDataFrame(docs, DOCS), tests, **options).collect()
    return {r["doc_id"]: r["overlap"] for r in rows}


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_overlap_matches_brute_force(spark, block_bytes):
    rng, window = random.Random(5), 3
    words = list("abcdefg") + ["é", "Zwölf", "x1"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 4, 6]))) for i in range(12)] + [(3, "a b c d"), (None, "g g g g"), (4, None)]
    docs = [(i, rng.choice([", ", "\n"]).join([text(8), text(9)]), "old") for i in range(40)] + [(90, None, None), (91, "", "x")]
    got = overlap(spark, docs, items, window=window, block_bytes=block_bytes)
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").replace(",", " ").split()
    for doc_id, body, _ in docs:
        body, hit, found = lower(body), set(), set()
        for item_id, item in items:
            item = lower(item)
            size = min(window, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for j in range(len(body) - size + 1):
                    if body[j:j + size] == item[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(item_id)
        row = got[doc_id]
        assert (row["n_words"], row["n_hit"]) == (len(body), len(hit))
        assert row["items"] == sorted(str(i) for i in found if i is not None)


def test_longest_match_goes_beyond_the_window(spark):
    item = " ".join(f"w{i}" for i in range(20))
    got = overlap(spark, [(1, "start " + " ".join(f"w{i}" for i in range(2, 17)) + " end", None)], [(7, item)])
    assert (got[1]["n_hit"], got[1]["longest"], got[1]["items"], got[1]["hits"]) == (15, 15, ["7"], [1, 16])


def test_contaminated_documents_go_and_columns_stay(spark):
    item = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, item, "a"), (2, "clean", "b"), (None, None, None)], DOCS)
    tests = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = drop_contaminated(docs, tests)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, None}
    assert drop_contaminated(docs, tests.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), tests).count() == 0


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    lowest = {x: x for edge in edges for x in edge}
    for _ in range(60):
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert sorted(map(tuple, got)) == sorted((x, lowest[x]) for x in linked)


def test_links_connect_what_close_pairs_connect(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 40, dtype=np.int64)
    near = [b ^ sum(1 << int(i) for i in rng.choice(63, k, replace=False)) for b in base[:25] for k in (1, 3, 4, 5)]
    prints = np.unique(np.concatenate([base, near]))
    close = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 4
    lowest = np.arange(len(prints))
    for _ in range(20):
        lowest = np.array([lowest[row].min() for row in close])
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint")
    got = {r["node"]: r["component"] for r in connected_components(link_fingerprints(frame)).collect()}
    for i, p in enumerate(prints.tolist()):
        group = prints[lowest == lowest[i]]
        assert got.get(p, p) == group.min()


def test_fingerprints_of_odd_texts():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One Two") == fingerprint("one\ttwo")
    assert fingerprint("É a") != fingerprint("é a")


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (3, long), (9, long.replace("word150 ", "other ")), (4, "quite another text of few words"),
            (7, None), (8, ""), (None, "a row without an id stands alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("kept")).withColumn("kept_id", F.lit(3))
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert groups == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 7, None: None}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted((r for r in docs.collect() if r[0] in (3, 4, 7, None)), key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(300)) for w in ("one", "two", "three"))
    rows = [(1, first), (1, first), (2, first), (1, second), (None, third), (None, third), (None, second), (3, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = drop_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, first), (1, second), (None, third), (3, "alone here")], key=str)
