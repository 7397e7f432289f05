"""Secrets in texts: long mixed strings, with a random forest against false alarms.

Candidates are strings that are long enough for a key and have letters with digits
among them, or capitals after small letters. The forest sees a candidate's length,
how often it changes between kinds of characters, how much of it consists of words
that documents use, the path that the text comes from and the words around it. It
learns from findings that were labelled by hand or by trying the secret. All steps
are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import written

MIN_LENGTH = 16
# Characters of each neighbouring word or sign that are looked at.
CONTEXT = 60
# Labelled findings that the forest is fitted on, picked by a hash.
MAX_FINDINGS = 20_000
TREES, DEPTH = 20, 6
# Documents in which a string of letters must stand alone to count as a word.
WORD_DOCUMENTS = 3

# Words that often name a secret, and path parts that often mean an example.
_NAMES = "token|secret|key|passw|pwd|api|auth|credential|bearer|access|private"
_EXAMPLES = "test|example|sample|mock|fixture|demo|doc"

FEATURES = ["length", "digits", "capitals", "changes", "distinct", "words", "hexadecimal",
            "quoted", "assigned", "named", "example_path", "path_depth"]


def find_candidates(docs: DataFrame, keep: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """Every candidate of the texts of ``docs``, one row each.

    Returns the columns ``keep``, position (of its word in the text), part (its place
    within that word), candidate, and what stands around it: word (the candidate
    with the signs beside it and the name before them), and the words earlier,
    before and after, which are null at the ends of a text. All of these are cut
    to the characters nearest to the candidate, as a file without white space is
    one word with many candidates. A missing text has none.
    """
    run = "[A-Za-z0-9+/_=-]"
    core = f"{run}{{{MIN_LENGTH},}}"
    end, start = lambda c: F.right(c, F.lit(CONTEXT)), lambda c: F.left(c, F.lit(CONTEXT))
    words = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("position"), w.alias("word"))),
                     lambda x: (F.length(x["word"]) >= MIN_LENGTH) & x["word"].rlike(core))
    near = lambda x, step: F.when(x["position"] + step >= 0, F.get("words", x["position"] + step))
    found = F.transform(words, lambda x: F.struct(
        x["position"].alias("position"), F.regexp_extract_all(x["word"], F.lit(f"{run}+|[^A-Za-z0-9+/_=-]+"), F.lit(0)).alias("parts"),
        end(near(x, -2)).alias("earlier"), end(near(x, -1)).alias("before"), start(near(x, 1)).alias("after")))
    # Runs and the signs between them take turns in ``parts``.
    beside = lambda i, step: F.coalesce(F.when(i + step >= 0, F.get("parts", i + step)), F.lit(""))
    runs = F.filter(F.transform("parts", lambda p, i: F.struct(i.alias("part"), p.alias("candidate"))),
                    lambda x: x["candidate"].rlike(f"^{core}") & x["candidate"].rlike("[A-Za-z]")
                    & x["candidate"].rlike("[0-9]|[a-z].*[A-Z]"))
    candidates = F.transform(runs, lambda x: F.struct(
        x["part"].alias("part"), x["candidate"].alias("candidate"),
        F.concat(end(beside(x["part"], -3)), end(beside(x["part"], -2)), end(beside(x["part"], -1)), x["candidate"],
                 start(beside(x["part"], 1))).alias("word")))
    return (docs.where(F.col("text").rlike(core))
            .select(*keep, F.split("text", r"\s+").alias("words"))
            .select(*keep, F.explode(found).alias("found")).select(*keep, "found.*")
            .select(*keep, "position", "earlier", "before", "after", F.explode(candidates).alias("found"))
            .select(*keep, "position", "found.*", "earlier", "before", "after"))


def _word_share(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, words): the share of each candidate that consists of words of ``docs``."""
    runs = candidates.select("id", F.length("candidate").alias("length"), F.explode(
        F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}"), F.lit(0))).alias("run"))
    # Each task counts its own words first, so a frequent one is not shuffled row by row.
    used = (docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("run"))
            .groupBy("run").count().where(F.col("count") >= WORD_DOCUMENTS).select("run"))
    return runs.join(used, "run").groupBy("id").agg((F.sum(F.length("run")) / F.first("length")).alias("words"))


def _describe(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    text, size = F.col("candidate"), F.length("candidate")
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    near = F.lower(F.concat_ws(" ", "earlier", "before", "word"))
    return candidates.join(_word_share(candidates, docs), "id", "left").fillna(0.0, ["words"]).withColumns({
        "length": size.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size,
        "hexadecimal": flag(text.rlike("^[0-9a-f]+$|^[0-9A-F]+$")),
        "quoted": flag(F.col("word").rlike("[\"'`]")),
        "assigned": flag(F.col("before").rlike("[=:]$") | F.col("word").rlike("[=:][\"'`]")),
        "named": flag(near.rlike(_NAMES)),
        "example_path": flag(F.lower("source").rlike(_EXAMPLES)),
        "path_depth": F.coalesce(F.size(F.split("source", "/")), F.lit(0)).cast("double"),
    })


def scan_secrets(docs: DataFrame, findings: DataFrame, *, max_findings: int = MAX_FINDINGS) -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text, source) with a score from 0 to 1 and is_secret.

    ``findings`` are labelled ones of earlier scans: the text that each was found in,
    its source, the string itself (candidate) and is_secret (boolean). Findings with no
    text, string or label, and those that are no candidate, teach nothing. When all
    findings agree, every candidate gets their label; without any, all count as
    secrets, so nothing is lost unseen.
    """
    labelled = (find_candidates(findings.select("text", "source", F.col("candidate").alias("known"),
                                                F.col("is_secret").cast("double").alias("label")),
                                ["source", "known", "label"])
                .where((F.col("candidate") == F.col("known")) & F.col("label").isNotNull()).drop("known")
                .withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType)))
    picked = labelled.orderBy(F.xxhash64("candidate", "word"), *labelled.drop("doc_id").columns).limit(max_findings)
    candidates = find_candidates(docs).withColumn("label", F.lit(None).cast("double")).unionByName(picked)
    described = written(_describe(written(candidates.withColumn("id", F.monotonically_increasing_id()),
                                          "candidates"), docs), "described")
    labelled, described = described.where("label IS NOT NULL"), described.where("label IS NULL")
    seen = [r["label"] for r in labelled.select("label").distinct().collect()]

    def result(score: Column) -> list[Column]:
        return [F.col(c) for c in ("doc_id", "source", "position", "part", "candidate")] + [
            score.alias("score"), (score >= 0.5).alias("is_secret")]

    if len(seen) < 2:
        return described.select(*result(F.lit(seen[0] if seen else 1.0)))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=7)
    scored = forest.fit(vector.transform(labelled)).transform(vector.transform(described))
    return scored.select(*result(F.element_at(vector_to_array("probability"), 2)))
