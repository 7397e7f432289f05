"""Near words, forms and roots equal a comparison of every two words."""

import random
import re
from collections import Counter

import pytest

from cohortflow.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words: dict[str, int], times: float = 5) -> dict[str, tuple]:
    near = {w: [v for v in words if v != w and one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= times * words[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("part", [10_000, 20])
def test_variants(spark, monkeypatch, part):
    monkeypatch.setattr(sv, "PART_WORDS", part)
    dice = random.Random(part)
    words = {"".join(dice.choices("abeéÿ", k=dice.randrange(1, 8))): 5 ** dice.randrange(1, 9) + dice.randrange(3)
             for _ in range(700)}
    words |= {"x" * 3000: 5, "x" * 3001: 25, "x" * 2999 + "y": 2000, "thunder": 5, "thundér": 5}
    rows = [(n, w, "other") for w, n in words.items()]
    got = sv.spelling_variants(spark.createDataFrame(rows, "n int, word string, root string")).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in got} == plain_variants(words)
    assert len(got) == len(words)


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_word_counts(spark):
    dice = random.Random(4)
    texts = [None, "", "a" * 100_000, "Éa×÷ÿ Ā"] + [
        "".join(dice.choices(["a", "B", "é", "Ã", "Ā", "ł", "×", "1", " ", "中", "\n"], k=dice.randrange(40)))
        for _ in range(400)]
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r["word"]: r["n"] for r in sv.count_words(docs, min_letters=2, min_count=2).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) > 1 and n > 1}
