"""Mixing sources of text to target weights.

The natural weights of the sources, their shares of all tokens, are raised to a
power between 0 and 1 (the inverse of a temperature) and normalised. The power
is found by bisection: the largest at which the weights reach a wanted entropy,
or the smallest at which no source is repeated more often than allowed. The
weights then become a schedule: each source's documents are dealt into blocks,
and every pass over a source takes its blocks in a new random order until the
source's token budget is spent.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.shared import written
from cohortflow.llm.token_counts import token_counter

MAX_REPEATS = 1.5
# Blocks that each source is dealt into; a budget is met to about half a block.
BLOCKS = 64
SEED = 17

def find_power(sizes: DataFrame, *, entropy: float | None = None, max_repeats: float = MAX_REPEATS,
               budget: float | None = None) -> tuple[float, float]:
    """(power, total token budget) for ``sizes``, a table with the ``tokens`` of each source.

    With ``entropy`` (in nats) the weights reach that entropy, or come as close
    as a power from 0 to 1 allows. Otherwise no source is read more than
    ``max_repeats`` times. Without a ``budget`` the total is such that the
    largest source is read exactly once, so no document is left out. Each job
    tries fifteen powers at once, which is four steps of bisection.
    """
    largest, smallest = sizes.agg(F.max("tokens"), F.min("tokens")).first()
    if largest is None:
        return 1.0, 0.0
    share = F.col("tokens") / F.lit(float(largest))

    def measure(powers: list[float]) -> list[tuple[float, float]]:
        sums = sizes.agg(*(f for p in powers for f in (
            F.sum(F.pow(share, F.lit(p))), F.sum(F.pow(share, F.lit(p)) * F.log(share))))).first()
        return list(zip(sums[::2], sums[1::2]))

    def flat_enough(power: float, total: float, logs: float) -> bool:
        """Whether the weights at this power are at least as even as wanted."""
        if entropy is not None:
            return np.log(total) - power * logs / total >= entropy
        spent = largest * total if budget is None else budget
        return spent / total / largest * (smallest / largest) ** (power - 1) > max_repeats

    low, high = 0.0, 1.0
    for _ in range(6):
        powers = [low + (high - low) * i / 16 for i in range(17)]
        even = [flat_enough(p, *sums) for p, sums in zip(powers, measure(powers))]
        last = max((i for i in range(17) if even[i]), default=None)
        if last is None or last == 16:
            low = high = powers[0] if last is None else powers[16]
            break
        low, high = powers[last], powers[last + 1]
    power = low if entropy is not None else high
    return power, float(budget if budget is not None else largest * measure([power])[0][0])


def plan_passes(blocks: DataFrame, power: float, budget: float, seed: int = SEED) -> DataFrame:
    """The schedule: (source, block, epoch, position) for every block to be read.

    ``blocks`` has the ``tokens`` of each block of each source. Epochs count the
    passes over a source from 0; position orders the blocks within a pass.
    """
    weights = blocks.groupBy("source").agg(F.sum("tokens").alias("size"))
    raised = F.pow(F.col("size").cast("double"), F.lit(power))
    total = weights.agg(F.sum(raised)).first()[0] or 1.0
    weights = weights.select(F.col("source").alias("of"), "size", (raised / total * budget).alias("wanted"))
    # A share within a millionth of whole passes is whole passes.
    passes = F.greatest(F.ceil(F.col("wanted") / F.col("size") - 1e-6), F.lit(1)).cast("int")
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", "source", F.lit(seed)), "block")
    return (blocks.join(weights, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), passes - 1)))
            .withColumn("position", F.row_number().over(order))
            .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
            # The last pass takes a block if at least half of it fits the budget.
            .where(F.col("before") + F.col("tokens") / 2
                   <= F.col("wanted") * (1 + 1e-6) - F.col("epoch") * F.col("size"))
            .select("source", "block", "epoch", "position"))


def mix_sources(docs: DataFrame, *, entropy: float | None = None, max_repeats: float = MAX_REPEATS,
                budget: float | None = None, blocks: int = BLOCKS, seed: int = SEED,
                tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` repeated and thinned out so that sources have their target weights.

    Needs doc_id, source and text. Sizes are tokens of ``tokenizer_file``, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names, and an end mark for each
    document. A row appears once for every pass that reads
    it, with a new column ``mix`` (epoch, position of its block in that pass,
    block); a column of that name is replaced. Order rows by epoch and position
    to read the mixture. Documents without a source form a source of their own.
    Empty input gives no rows.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).cast("int")
    n_tokens = token_counter(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = written(docs.select("source", block.alias("block"), (n_tokens("text") + 1).alias("tokens"))
                    .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    power, total = find_power(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")),
                              entropy=entropy, max_repeats=max_repeats, budget=budget)
    # Written first, so that Spark knows how small the schedule is when it plans the join.
    plan = written(plan_passes(sizes, power, total, seed).select(
        F.col("source").alias("_of"), F.struct("epoch", "position", "block").alias("_mix")), "schedule")
    rows = docs.select(F.struct("*").alias("_row"), F.col("source").alias("_source"), block.alias("_block"))
    rows = rows.join(plan, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_mix.block")))
    return rows.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c != "mix"), F.col("_mix").alias("mix"))


def mixture(docs: DataFrame) -> DataFrame:
    """One row per document and pass: doc_id, source, epoch, position and block."""
    return mix_sources(docs.select("doc_id", "source", "text")).select("doc_id", "source", "mix.*")
