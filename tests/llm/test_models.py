"""Toxicity, language, quality and secret models on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import language, line_quality, secret_scan, toxicity
from cohortflow.llm.shared import is_held_out

SYLLABLES = {"en": "the and ing er tion th ou".split(), "de": "der sch ung ein lich ü ß".split()}


def prose(rng, lang="en", n=60):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]).capitalize() + "." for i in range(0, n, 12))


@pytest.fixture(scope="module")
def rude(spark):
    """Made-up documents; those with an insult are labelled toxic."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        text = prose(rng) + (" " + " ".join(rng.sample(["moron", "worthless", "stupid"], 2)) if toxic else "")
        rows.append((i, text, int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").cache()


def test_disguised_insults_are_restored(spark, rude):
    model = toxicity.train(rude.select("doc_id", "text"), rude.select("doc_id", "toxic"))
    assert {"moron ", "stupid "} <= set(model[1])
    spelling = model[0]
    assert [spelling.restore(w) for w in ("m0r0n", "stuuuupid", "$tup1d", "w0rthle$$")] == [
        "moron", "stupid", "stupid", "worthless"]
    assert "moron" in toxicity.tokens("a m o r o n here")
    rng = random.Random(8)
    texts = [prose(rng) + end for end in ("", " m0r0n and $tup1d", " m o r o n, stuuupid", " 2024 $5 a b")]
    probes = spark.createDataFrame(list(enumerate([*texts, None, ""], 5000)), "doc_id bigint, text string")
    scores = toxicity.toxicity_scores(rude.select("doc_id", "text").union(probes), rude.select("doc_id", "toxic"))
    got = [r["predicted"] for r in scores.where("doc_id >= 5000").orderBy("doc_id").collect()]
    assert got == [0, 1, 1, 0, 0, 0]
    held = scores.where("held_out").join(rude.select("doc_id", "toxic"), "doc_id")
    assert held.where("predicted = toxic").count() >= 0.98 * held.count()


def test_every_disguise_reaches_the_decoder(spark):
    # Made-up text with insults, which the spelling model learns from.
    docs = spark.createDataFrame([("you idiot and you ass, this is as it is. " * 50,)], "text string")
    spelling = toxicity.SpellingModel(toxicity.letter_counts(docs))
    seen = lambda text: set().union(*(spelling.features(t) for t in toxicity.tokens(text)))
    for text in ("iidiot", "iiddiioott", "i d i o t", "i  d  i  o  t", "i*d*i*o*t", "i - d - i - o - t", "i d ! 0 t",
                 "1d!o+", "!diot", "idiot!", "**idiot**", "x i/d/i/o/t y", "you  i d i o t !"):
        assert "idiot " in seen(text), text
    for text in ("a$$", "a s s", "@$$", "a.$.$"):
        assert "ass " in seen(text), text
    assert {"tall ", "too "} <= seen("tall too")
    for text in ("!" * 100_000, "a " * 100_000, "! a" * 50_000, "- " * 100_000):
        assert len(toxicity.tokens(text)) < 10
    assert all("stupid" in spelling.words("$" * n + "tupid") for n in (1, 3, 4, 9))
    assert spelling.words("!" * 100_000) == []


def test_toxicity_without_labels(spark, rude):
    docs = rude.select("doc_id", "text").limit(5)
    assert {r["predicted"] for r in toxicity.toxicity_scores(docs, rude.limit(0)).collect()} == {0}
    assert toxicity.toxicity_scores(docs.limit(0), rude).count() == 0
    assert toxicity.drop_toxic(rude, rude).columns == rude.columns


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, lang, 30), lang) for i, lang in enumerate(["en", "de"] * 150)]
    rows += [(1000, None, "en"), (1001, "12 %%", "de"), (1002, "", None), (None, "the and thing", None), (1003, "DER SCHÜ", None)]
    got = {r["doc_id"]: r for r in language.language_report(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:300])
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002, None, 1003)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    empty = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    assert language.language_report(empty).first()["lang_pred"] == "und"


def test_code_lengths_follow_the_frozen_counts():
    data = np.frombuffer(b"abab", np.uint8)
    codes, counts = np.unique(language._trigrams(data, np.array([0, 4]))[0], return_counts=True)
    trees = language.ContextTrees(["x"], codes, counts[:, None].astype(float))
    # Every context has one symbol seen once: half for it, half to escape.
    assert trees.code_lengths(data, np.array([0, 4])) == pytest.approx(4.0)


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(6)
    junk = lambda: " ".join(f"{w}***" for w in prose(rng).split())
    rows = [(i, junk() if i % 4 == 0 else prose(rng), int(i % 4 != 0)) for i in range(400)]
    rows += [(900, None, None), (901, "short text", None), (902, "\n".join(["the same line again and again once more"] * 9), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    got = {r["doc_id"]: r for r in line_quality.quality_report(docs, docs.select("doc_id", "quality")).collect()}
    assert all(got[i]["kept"] == bool(good) for i, _, good in rows[:400])
    assert [got[i]["base_failed"] for i in (900, 901, 902)] == [True] * 3
    assert (got[900]["n_words"], got[902]["n_dup_lines"], got[902]["n_repeat_words"]) == (0, 8, 72)
    unlabelled = line_quality.quality_report(docs, docs.limit(0)).where("kept").count()
    assert unlabelled == 400


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(1)
    for _ in range(20):
        model = line_quality.LineModel(np.array([1.0]), rng.normal(size=(2, 2)))
        scores = rng.normal(size=6)
        value = lambda y: scores @ y + sum(model.switch[a, b] for a, b in zip(y, y[1:]))
        best = max((tuple(map(int, f"{i:06b}")) for i in range(64)), key=value)
        assert model.label(scores[:, None], np.array([0, 6])).tolist() == list(map(bool, best))


def test_secrets_and_lookalikes(spark):
    # Keys and hashes are made up for the test.
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = []
    for i in range(300):
        key = "a1" + digits(38)
        rows.append((i, f'{prose(rng)} token = "{key}" end' if i % 2 else f"{prose(rng)} commit {key} end", "src", key, bool(i % 2)))
    docs = spark.createDataFrame(rows + [(None, None, None, None, None)],
                                 "doc_id bigint, text string, source string, candidate string, is_secret boolean")
    judged = secret_scan.scan_secrets(docs, docs.where(~is_held_out(F.col("doc_id")))).collect()
    assert {r["doc_id"]: r["is_secret"] for r in judged} == {r[0]: r[4] for r in rows}
    assert secret_scan.scan_secrets(docs, docs.limit(0)).where("is_secret").count() == 300


def test_candidates_mix_letters_with_digits_or_cases(spark):
    # Keys are made up for the test.
    texts = ["pw = qWeRtZuIoPaSdFgHjK", "key: 0123456789abcdef", "1234567890123456789", "-----------------------",
             "Internationalization-of-names", "short1A", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    found = {r["doc_id"]: r["candidate"] for r in secret_scan.find_candidates(docs).collect()}
    assert found == {0: "qWeRtZuIoPaSdFgHjK", 1: "0123456789abcdef"}


def test_word_share_against_brute_force(spark):
    rng = random.Random(8)
    words = ["header", "section", "token", "value", "rare"]
    texts = [" ".join(rng.choices(words[:4], k=5)) for _ in range(8)] + ["rare rare rare", "Rare"]
    strings = ["".join(rng.choice(words) + rng.choice("_1X") for _ in range(4)) for _ in range(20)]
    docs = spark.createDataFrame([(t,) for t in texts + [None]], "text string")
    got = {r["id"]: r["words"] for r in secret_scan._word_share(
        spark.createDataFrame(list(enumerate(strings)), "id bigint, candidate string"), docs).collect()}
    used = {w for w in words if sum(w in t.lower().split() for t in texts) >= secret_scan.WORD_DOCUMENTS}
    for i, text in enumerate(strings):
        length = sum(len(run) for run in re.findall("[a-z]{4,}", text.lower()) if run in used)
        assert got.get(i, 0.0) == pytest.approx(length / len(text))


def test_every_key_of_a_text_without_spaces_is_a_candidate(spark):
    # Keys are made up for the test.
    keys = [f"wJalrXUtnFEMIbPxRfiCYEXAMPLEKEY{i}" for i in range(3)]
    packed = "{" + ",".join(f'"aws_secret_access_key":"{k}"' for k in keys) + "}"
    docs = spark.createDataFrame([(1, packed, "a.json"), (2, f"id,name,{keys[0]},{keys[1]}", "b.csv"), (3, f"key = {keys[2]}", "c")],
                                 "doc_id bigint, text string, source string")
    found = secret_scan.find_candidates(docs).orderBy("doc_id", "position", "part").collect()
    assert [(r["doc_id"], r["candidate"]) for r in found] == [
        *((1, k) for k in keys), (2, keys[0]), (2, keys[1]), (3, keys[2])]
    assert len({(r["doc_id"], r["position"], r["part"]) for r in found}) == 6
    assert all("secret_access_key" in r["word"] and r["word"].count("wJalr") == 1 for r in found[:3])
    judged = secret_scan.scan_secrets(docs, docs.select(
        "text", "source", F.lit("").alias("candidate"), F.lit(True).alias("is_secret")))
    assert judged.count() == 6
