"""Episode operators: cohort restriction, sequencing, labels and exclusions.

An *episode* is a row with an entity key (a patient), a start and an end time
(an ICU stay). Sequencing numbers a patient's episodes and looks at
neighbours. Its windows run per (entity, range piece), so an entity with very
many episodes does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import as_timestamp, gap_days, within_horizon
from cohortflow.operators.ranges import order_pieces


def keep_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(list(values)))


def restrict_to(df: DataFrame, cohort: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a match in ``cohort`` on ``keys`` (a semi-join).

    Each row is kept once, however many matches it has; NULL keys match nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(cohort.select(*keys), on=keys, how="left_semi")


def sequence_episodes(df: DataFrame, entity: str, start: str, end: str, id_col: str,
                      horizon_days: int, day_mode: str = "elapsed",
                      pieces: int | None = None) -> DataFrame:
    """Add neighbour times, day gaps, readmission labels and history counts.

    ``id_col`` tells episodes apart: no value may occur twice.
    Per ``entity``, episodes are ordered by ``start`` then ``id_col``:

    - ``next_<start>`` / ``prev_<end>``: the next episode's start, the previous
      episode's end;
    - ``days_between_admissions`` / ``days_since_last_admission``: signed whole
      days from this end to the next start, and from the previous end to this
      start (see :func:`cohortflow.functions.gap_days`);
    - ``readmitted_next`` / ``is_readmission``: 1 when that gap is below
      ``horizon_days`` (negative gaps included), else 0;
    - ``prior_admissions``: number of earlier episodes;
    - ``rn``: 1 for the episode that ends last (NULL ends last, ties by larger
      id first).

    No window spans a whole entity: rows are cut into range pieces of the order
    (see :mod:`cohortflow.operators.ranges`), windows run per (entity, piece),
    and the neighbours and counts that cross piece boundaries come from
    per-piece summaries. An entity holding a large share of all episodes, even
    at a single start time, is thus spread over many tasks. ``pieces`` defaults
    to the shuffle partition count.
    """
    next_start, prev_end = f"next_{start}", f"prev_{end}"
    sequenced = _sequence_by_pieces(df, entity, start, end, id_col, next_start, prev_end, pieces)
    return (
        sequenced
        .withColumn("days_between_admissions", gap_days(end, next_start, day_mode))
        .withColumn("days_since_last_admission", gap_days(prev_end, start, day_mode))
        .withColumn("readmitted_next", within_horizon("days_between_admissions", horizon_days))
        .withColumn("is_readmission", within_horizon("days_since_last_admission", horizon_days))
    )


def _sequence_by_pieces(df: DataFrame, entity: str, start: str, end: str, id_col: str,
                        next_start: str, prev_end: str, pieces: int | None) -> DataFrame:
    """Neighbours, prior count and recency rank from windows per range piece.

    Every episode enters twice: in start order, for its neighbours and the prior
    count, and in end order, for ``rn``. Both orders are cut into range pieces
    together and windowed per (order, entity, piece). A piece's first row of an
    entity takes its previous end from the last row of the entity's nearest earlier
    piece, its last row takes its next start from the first row of the nearest later
    one, and positions add the entity's rows in all earlier pieces. The two entries
    of an episode then meet by id.
    """
    by_end = F.col("_by_end")
    others = [c for c in df.columns if c not in (entity, start, end, id_col)]
    rows = df.withColumn("_by_end", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "_by_end", entity, start, end, id_col, F.when(~by_end, F.struct(F.lit(0), *others)).alias("_row"))
    order = [F.when(~by_end, F.col(start)).asc_nulls_first(), F.when(~by_end, F.col(id_col)).asc(),
             # Latest end first, NULL ends last, larger id first.
             F.when(by_end, F.col(end)).desc_nulls_last(), F.when(by_end, F.col(id_col)).desc()]
    rows = order_pieces(rows, ["_by_end", entity], order, pieces)

    keys = ["_by_end", entity, "_piece"]
    within = Window.partitionBy(*keys).orderBy(*order)
    first_to_last = F.struct(*(F.when(~by_end, F.col(c)) for c in (start, id_col)))
    summary = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(start), first_to_last).alias("_first_start"),
        F.max_by(F.col(end), first_to_last).alias("_last_end"))
    across = Window.partitionBy("_by_end", entity).orderBy("_piece")
    summary = summary.select(
        F.col("_by_end").alias("_of_order"), F.col(entity).alias("_of_entity"), F.col("_piece").alias("_of_piece"), "_n",
        F.lead("_first_start").over(across).alias("_next_first_start"),
        F.lag("_last_end").over(across).alias("_prev_last_end"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    # A NULL entity is one entity, as in a window partition.
    same = ((by_end == F.col("_of_order")) & (F.col("_piece") == F.col("_of_piece"))
            & F.col(entity).eqNullSafe(F.col("_of_entity")))
    placed = (rows.withColumn("_lead", F.lead(start).over(within))
                  .withColumn("_lag", F.lag(end).over(within))
                  .withColumn("_pos", F.row_number().over(within))
                  .join(summary, same, "left"))
    position = F.col("_pos") + F.col("_before")
    found = placed.groupBy(id_col).agg(
        *(F.max(c).alias(c) for c in (entity, start, end)),
        F.any_value("_row", True).alias("_row"),
        F.max(F.when(~by_end, F.when(F.col("_pos") == F.col("_n"), F.col("_next_first_start"))
                     .otherwise(F.col("_lead")))).alias(next_start),
        F.max(F.when(~by_end, F.when(F.col("_pos") == 1, F.col("_prev_last_end"))
                     .otherwise(F.col("_lag")))).alias(prev_end),
        F.max(F.when(~by_end, position - 1)).cast("bigint").alias("prior_admissions"),
        F.max(F.when(by_end, position)).cast("bigint").alias("rn"))
    kept = [F.col("_row")[c].alias(c) if c in others else F.col(c) for c in df.columns]
    return found.select(*kept, next_start, prev_end, "prior_admissions", "rn")


def alive_at_end(event: str, end: str) -> Column:
    """True when ``event`` (a DATE, read as midnight) is NULL or not before
    ``end``; a NULL ``end`` with a known event is False."""
    ev = F.col(event)
    return F.coalesce(ev.isNull() | (as_timestamp(ev) >= F.col(end)), F.lit(False))


def label_uncensored(event: str, end: str, recency: str = "rn", horizon_days: int = 30,
                     day_mode: str = "elapsed") -> Column:
    """True unless this is the entity's last episode (``recency`` 1) and the
    terminal event follows ``end`` within ``horizon_days`` whole days (day
    ``horizon_days`` itself included); a NULL ``end`` with a known event on
    the last episode is False."""
    ev = F.col(event)
    gap = gap_days(F.col(end), as_timestamp(ev), day_mode)
    keep = ev.isNull() | (F.col(recency) > 1) | (gap > F.lit(horizon_days))
    return F.coalesce(keep, F.lit(False))


def exclude_terminal(df: DataFrame, event: str, end: str) -> DataFrame:
    """Drop episodes that ended after the terminal event (a death in the stay)."""
    return df.where(alive_at_end(event, end))


def exclude_censored(df: DataFrame, event: str, end: str, recency: str = "rn",
                     horizon_days: int = 30, day_mode: str = "elapsed") -> DataFrame:
    """Drop an entity's last episode when the terminal event follows too soon,
    since its readmission label is censored. ``recency`` is taken as computed
    before any filtering."""
    return df.where(label_uncensored(event, end, recency, horizon_days, day_mode))


def with_label(df: DataFrame, label: str, value) -> DataFrame:
    """Rows of one class; ``value=None`` keeps every row."""
    if value is None:
        return df
    return df.where(F.col(label) == F.lit(value))


def for_subject(df: DataFrame, subject_id: int, column: str = "subject_id") -> DataFrame:
    """Rows of one patient; an equality filter that reaches the Parquet scan."""
    return df.where(F.col(column) == F.lit(subject_id))


def visited_unit(df: DataFrame, transfers: DataFrame, unit: str,
                 key: str = "hadm_id", unit_col: str = "careunit") -> DataFrame:
    """Rows whose ``key`` has at least one transfer through ``unit``."""
    passed = transfers.where(F.col(unit_col) == F.lit(unit)).select(key)
    return df.join(passed, on=key, how="left_semi")
