"""Token counts equal the tokenizer's own on whole texts."""

import os
import random
import weakref

import pytest
from tokenizers import Tokenizer

from cohortflow.llm.token_counts import piece_counter, token_counts
from cohortflow.llm.token_store import encoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="no tokenizer files")

# What random texts are made of; the last two are tokens of their own in one tokenizer.
PARTS = ["a", "B", "cd", "é", "e", "́", "̸", "7", "12", "'s", "'", ".", ",", "<", "中", "İ", "Σ", "😀", " ", " ", "  ", "\n", "\t",
         "\x1c", "\x85", "\xa0", "　", "<|endoftext|>", "<|startoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_encoding(spark, name):
    letters = random.Random(3)
    texts = ["", None, None, "word " * 3000, "long" * 5000] + \
        ["".join(letters.choices(PARTS, k=letters.randrange(1, 15))) for _ in range(5000)]
    rows = [(i if i % 7 else None, text, "x") for i, text in enumerate(texts)]
    path = os.path.join(FOLDER, name)
    got = token_counts(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string"), path).collect()
    plain = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, _ in rows:
        n = len(plain.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 2048))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert token_counts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_a_worker_keeps_the_tables_of_one_operation():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tables = weakref.ref(encoder(definition))
    assert encoder(definition) is tables()
    counter = piece_counter(definition)
    assert tables() is None
    assert piece_counter(definition) is counter
