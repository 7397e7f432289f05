"""Token files read back exactly; source weights and schedules."""

import os
import random
import uuid
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortflow.llm.mixing import find_power, mix_sources, plan_passes
from cohortflow.llm.token_store import encoder, read_document, read_tokens, write_tokens
from cohortflow.session import scratch_path

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")

TEXTS = ["", " ", "\n", "a\n\nb", "a\n\n b  c ", "it's, o'clock.", "tab\tand\r\nline", "é. ñ, '. ²,", "1st, 2nd.",
         "non breaking 　wide", "\x1c odd \x85", "<|x|> 😀😀 ok", "word " * 3000]

# What random texts are made of: white space of all kinds, signs and an added token.
ALPHABET = ["a", "B", "é", "7", "'", "s", ".", ",", "-", "中", "😀", "́", " ", " ", " ", "\n", "\r", "\t", "\x1c", "\x85",
            "\xa0", "\u1680", "\u2003", "\u200b", "\u2028", "\u202f", "\u205f", "\u3000", "<|endoftext|>"]


@needs_tokenizer
def test_encoder_equals_the_tokenizer():
    plain = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        coder = encoder(file.read())
    letters = random.Random(5)
    texts = TEXTS + [None] + ["".join(letters.choices(ALPHABET, k=letters.randrange(12))) for _ in range(20_000)]
    for text, ids in zip(texts, coder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text[:30]


@needs_tokenizer
@pytest.mark.parametrize("copies", [0, 1, 40])
def test_token_files_round_trip(spark, copies):
    plain = Tokenizer.from_file(TOKENIZER)
    rows = [(i * 100 + j, text, "x") for i in range(copies) for j, text in enumerate(TEXTS)] + [(7_000, None, None)] * 2
    docs = spark.createDataFrame(rows if copies else [], "doc_id bigint, text string, start string")
    path = scratch_path(spark, f"store-{uuid.uuid4().hex}")
    write_tokens(docs, path, TOKENIZER)
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r["start"])
    expected = [(i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in sorted(rows, key=lambda r: r[0])]
    assert [(r["doc_id"], r["ids"]) for r in got] == (expected if copies else [])
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]
    if copies:
        assert read_document(spark, path, 5) == expected[5][1]
        with pytest.raises(KeyError):
            read_document(spark, path, 99_999)


def sizes(spark, *tokens):
    return spark.createDataFrame([(t,) for t in tokens], "tokens bigint")


def test_power_meets_the_repetition_limit(spark):
    power, budget = find_power(sizes(spark, 1000, 100, 10), max_repeats=2)
    raised = [t ** power for t in (1000, 100, 10)]
    repeats = [r / sum(raised) * budget / t for r, t in zip(raised, (1000, 100, 10))]
    assert repeats[0] == pytest.approx(1, abs=1e-3) and repeats[2] == pytest.approx(2, abs=1e-3)


def test_power_meets_the_entropy(spark):
    from math import log
    power, _ = find_power(sizes(spark, 1000, 100, 10), entropy=0.9)
    raised = [t ** power for t in (1000, 100, 10)]
    assert -sum(r / sum(raised) * log(r / sum(raised)) for r in raised) == pytest.approx(0.9, abs=1e-4)
    assert find_power(sizes(spark, 1000, 10), entropy=5.0)[0] == 0
    assert find_power(sizes(spark, 1000, 10), entropy=0.0)[0] == 1
    assert find_power(sizes(spark), entropy=0.5) == (1.0, 0.0)


@needs_tokenizer
def test_mixture_keeps_all_documents_and_meets_the_shares(spark):
    rows = [(i, "two words", "large", 1) for i in range(4000)] + [(9000 + i, "two words", None, 2) for i in range(600)]
    rows += [(20_000, None, "tiny", 3), (None, "", "tiny", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix int")
    got = mix_sources(docs, max_repeats=2).collect()
    seen = Counter(r["doc_id"] for r in got)
    assert set(seen) == {r[0] for r in rows} and max(seen.values()) <= 2
    assert Counter(r["source"] for r in got)["large"] == 4000
    power, budget = find_power(sizes(spark, 12_000, 1800, 2), max_repeats=2)
    wanted = budget * 1800 ** power / (12_000 ** power + 1800 ** power + 2 ** power) / 3
    assert Counter(r["source"] for r in got)[None] == pytest.approx(wanted, abs=600 / 64 * 2)
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_budget_takes_part_of_a_source(spark):
    blocks = spark.createDataFrame([("a", b, 10) for b in range(20)], "source string, block int, tokens bigint")
    assert plan_passes(blocks, 1.0, 100.0).count() == 10
    assert sorted(r["epoch"] for r in plan_passes(blocks, 1.0, 300.0).collect()) == [0] * 20 + [1] * 10


@needs_tokenizer
def test_sources_weigh_by_tokens_not_by_words(spark):
    """A source without spaces between words is as large as its tokens."""
    rows = [(i, "one two three four", "spaced") for i in range(100)] + [(200 + i, "中文字" * 20, "unspaced") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    seen = Counter(r["source"] for r in mix_sources(docs, max_repeats=2).collect())
    assert seen["unspaced"] == 50 and seen["spaced"] > 100
