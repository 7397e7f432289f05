"""Streaming cohort jobs.

Each ``start_*`` function starts a query and returns the ``StreamingQuery``;
``checkpoint`` is the query's checkpoint folder (state store and progress
log) and must stay the same across restarts of one logical stream. Each
``read_*`` function returns the current result from the query's output.

- notes: ``dropDuplicates`` keeps one copy of each distinct note row, with a
  compact key per seen row (text as a SHA-256 digest) in the state store; a
  file sink appends new distinct rows exactly once.
- vitals: per-stay streaming aggregations (mean, max, min, last observed) in
  update mode; changed stays go to a :class:`KeyedChangelog`.
- alerts: a streaming aggregation keeps the extremes of each stay, vital and time;
  each micro-batch finds the episodes of the vitals it touched again, since a late
  reading may extend, join, split or withdraw them.
- labelled stays: each micro-batch appends its cohort stays to a stay log
  (a keyed changelog on shared storage) and re-sequences, with the batch
  operator, every stay of the patients it touched, since a later stay changes
  the labels, gaps and ranks of earlier ones. No patient's stays are held in
  one state row or one task.
- feature table: rows of any source table stream in; each micro-batch builds the
  feature rows of the patients they belong to again, with the batch plan over
  these patients' rows, since any source can complete or relabel earlier stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.episodes import sequence_episodes
from cohortflow.operators.features import last_observed_columns, summary_columns
from cohortflow.plans import alerts as alert_rules
from cohortflow.plans import cohort
from cohortflow.plans.clinical import EMERGENCY_ADMISSION_TYPES, HORIZON_DAYS, VITALS
from cohortflow.session import checkpoint_root
from cohortflow.sources.tables import Tables, load_table, nan_to_null
from cohortflow.streaming.sinks import KeyedChangelog, stream_table

NOTE_COLUMNS = ("note_id", "subject_id", "hadm_id", "note_type", "note_seq", "charttime",
                "storetime", "text")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# --------------------------------------------------------------------------
# Notes


def start_notes_dedup(spark: SparkSession, root: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep each distinct discharge-note row once across all batches.

    The state store keeps one key per distinct row: the row with its text
    replaced by the text's SHA-256 digest and length, so state grows with the
    number of notes rather than with their text.
    """
    notes = stream_table(spark, root, "discharge", max_files_per_trigger).select(*NOTE_COLUMNS)
    digest = {"_text_sha256": F.sha2("text", 256), "_text_length": F.length("text")}
    key = [c for c in NOTE_COLUMNS if c != "text"] + list(digest)
    writer = (notes.withColumns(digest).dropDuplicates(key).drop(*digest)
                   .writeStream.format("parquet").outputMode("append")
                   .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_notes_dedup(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*NOTE_COLUMNS)


# --------------------------------------------------------------------------
# Vitals


def _vital_schema(prefixes) -> T.StructType:
    fields = [T.StructField("stay_id", T.LongType())]
    for p in prefixes:
        fields += [T.StructField(f"{p}_{v}", T.DoubleType()) for v in VITALS]
    return T.StructType(fields)


SUMMARY_SCHEMA = _vital_schema(("avg", "max", "min"))
LAST_SCHEMA = _vital_schema(("last",))


def start_vitals_summary(spark: SparkSession, root: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Per-stay mean, maximum and minimum of each vital sign."""
    rows = nan_to_null(stream_table(spark, root, "vitalsign", max_files_per_trigger)
                       .select("stay_id", *VITALS), VITALS)
    agg = rows.groupBy("stay_id").agg(*summary_columns(VITALS))
    sink = KeyedChangelog(output, ["stay_id"], SUMMARY_SCHEMA)
    writer = (agg.writeStream.outputMode("update").foreachBatch(sink.write_batch)
                 .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_vitals_summary(spark: SparkSession, output: str) -> DataFrame:
    return KeyedChangelog(output, ["stay_id"], SUMMARY_SCHEMA).read(spark)


def start_vitals_last_observed(spark: SparkSession, root: str, output: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Per-stay last non-missing reading of each vital sign, whatever order
    the rows arrive in (the state keeps the latest (time, value) per vital)."""
    rows = nan_to_null(stream_table(spark, root, "vitalsign", max_files_per_trigger)
                       .select("stay_id", "charttime", *VITALS), VITALS)
    agg = rows.groupBy("stay_id").agg(*last_observed_columns("charttime", VITALS))
    sink = KeyedChangelog(output, ["stay_id"], LAST_SCHEMA)
    writer = (agg.writeStream.outputMode("update").foreachBatch(sink.write_batch)
                 .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_vitals_last_observed(spark: SparkSession, output: str) -> DataFrame:
    return KeyedChangelog(output, ["stay_id"], LAST_SCHEMA).read(spark)


# --------------------------------------------------------------------------
# Alerts

MOMENT_SCHEMA = T.StructType([
    T.StructField("stay_id", T.LongType()),
    T.StructField("vital", T.StringType()),
    T.StructField("charttime", T.TimestampNTZType()),
    T.StructField("lowest", T.DoubleType()),
    T.StructField("highest", T.DoubleType()),
])

# An alert without an end was withdrawn.
ALERT_SCHEMA = T.StructType([
    T.StructField("stay_id", T.LongType()),
    T.StructField("vital", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("direction", T.StringType()),
    T.StructField("end_time", T.TimestampNTZType()),
])


class RefreshAlerts:
    """``foreachBatch`` callback keeping alerts current.

    A batch holds the new extremes of every (stay, vital, time) that got readings. They
    are logged; then the episodes of the vitals concerned are found again from all their
    logged times. Earlier alerts that no longer hold are withdrawn. A replayed batch
    stores the same rows again.
    """

    def __init__(self, moments: str, alerts: str):
        self.moments = KeyedChangelog(moments, alert_rules.READING, MOMENT_SCHEMA)
        self.alerts = KeyedChangelog(alerts, ["stay_id", "vital", "start_time"], ALERT_SCHEMA)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        touched = self.moments.write_batch(batch, epoch_id).select("stay_id", "vital").distinct()
        found = alert_rules.sustained_episodes(self.moments.read(spark, within=touched))
        known = self.alerts.read(spark, within=touched, up_to=epoch_id - 1).select("stay_id", "vital", "start_time")
        current = known.join(found, known.columns, "full")
        self.alerts.write_batch(current, epoch_id)


def start_vital_alerts(spark: SparkSession, root: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       moment_log: str | None = None) -> StreamingQuery:
    """Alerts on vitals that stay out of range while charted rows stream in, in any
    order. ``moment_log`` (default: a folder inside ``checkpoint``) holds the extremes of
    every time seen and must persist with the checkpoint."""
    readings = alert_rules.watched_readings(stream_table(spark, root, "vitalsign", max_files_per_trigger))
    moments = readings.groupBy(*alert_rules.READING).agg(*alert_rules.extremes())
    refresh = RefreshAlerts(moment_log or f"{checkpoint.rstrip('/')}/moment_log", output)
    writer = (moments.writeStream.outputMode("update").foreachBatch(refresh)
                     .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_vital_alerts(spark: SparkSession, output: str) -> DataFrame:
    alerts = KeyedChangelog(output, ["stay_id", "vital", "start_time"], ALERT_SCHEMA).read(spark)
    return alerts.where("end_time is not null")


# --------------------------------------------------------------------------
# Labelled stays

LABELLED_SCHEMA = T.StructType([
    T.StructField("stay_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("intime", T.TimestampNTZType()),
    T.StructField("outtime", T.TimestampNTZType()),
    T.StructField("next_intime", T.TimestampNTZType()),
    T.StructField("prev_outtime", T.TimestampNTZType()),
    T.StructField("days_between_admissions", T.LongType()),
    T.StructField("days_since_last_admission", T.LongType()),
    T.StructField("readmitted_next", T.LongType()),
    T.StructField("is_readmission", T.LongType()),
    T.StructField("prior_admissions", T.LongType()),
    T.StructField("rn", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("los", T.DoubleType()),
])

STAY_LOG_SCHEMA = T.StructType([
    T.StructField("stay_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("intime", T.TimestampNTZType()),
    T.StructField("outtime", T.TimestampNTZType()),
    T.StructField("los", T.DoubleType()),
])


class RelabelTouchedPatients:
    """``foreachBatch`` callback keeping readmission labels current.

    A batch's stays are stored as that epoch in the stay log; then all logged
    stays of the patients present in the batch are sequenced again by
    :func:`~cohortflow.operators.episodes.sequence_episodes` (which splits a
    patient with very many stays over many tasks) and stored as that epoch in
    the label changelog. A replayed batch writes the same rows again under a
    new attempt, which readers collapse.
    """

    def __init__(self, stay_log: str, labels: str, horizon_days: int, day_mode: str):
        self.log = KeyedChangelog(stay_log, ["stay_id"], STAY_LOG_SCHEMA)
        self.labels = KeyedChangelog(labels, ["stay_id"], LABELLED_SCHEMA)
        self.horizon_days = horizon_days
        self.day_mode = day_mode

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        touched = self.log.write_batch(batch, epoch_id).select("subject_id").distinct()
        stays = self.log.read(spark, within=touched)
        labelled = sequence_episodes(stays, "subject_id", "intime", "outtime", "stay_id",
                                     self.horizon_days, self.day_mode)
        self.labels.write_batch(labelled, epoch_id)


def start_labelled_stays(spark: SparkSession, root: str, output: str, checkpoint: str,
                         horizon_days: int = HORIZON_DAYS, day_mode: str = "elapsed",
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         stay_log: str | None = None) -> StreamingQuery:
    """Readmission labels kept current while ICU stays stream in; admissions
    are read as a table. ``stay_log`` (default: a folder inside
    ``checkpoint``) holds every cohort stay seen and must persist with the
    checkpoint."""
    emergency = (Tables(spark, root)("admissions", ["hadm_id", "admission_type"])
                 .where(F.col("admission_type").isin(list(EMERGENCY_ADMISSION_TYPES)))
                 .select("hadm_id"))
    stays = (stream_table(spark, root, "icustays", max_files_per_trigger)
             .select(*STAY_LOG_SCHEMA.fieldNames())
             .join(emergency, "hadm_id", "left_semi"))
    relabel = RelabelTouchedPatients(stay_log or f"{checkpoint.rstrip('/')}/stay_log", output,
                                     horizon_days, day_mode)
    writer = (stays.writeStream.foreachBatch(relabel)
                   .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_labelled_stays(spark: SparkSession, output: str) -> DataFrame:
    return KeyedChangelog(output, ["stay_id"], LABELLED_SCHEMA).read(spark)


# --------------------------------------------------------------------------
# Feature table

# The column by which a row of each source table is traced to its patient.
SOURCE_KEYS = {
    "icustays": "subject_id", "patients": "subject_id", "discharge": "subject_id",
    "admissions": "hadm_id", "charlson": "hadm_id",
    "vitalsign": "stay_id", "first_day_lab": "stay_id", "first_day_weight": "stay_id",
    "first_day_height": "stay_id", "oasis": "stay_id", "score_events": "stay_id",
}

_WHOLE = ("hadm_id", "subject_id", "stay_id", "age", "readmitted_next", "is_readmission",
          "days_between_admissions", "days_since_last_admission", "prior_admissions", "charlson")
_TEXT = ("admission_type", "note_id", "gender", "race", "insurance")
_TIME = ("charttime", "outtime")

# Stored feature rows; the note text stays in its source table.
FEATURE_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in _WHOLE else T.StringType() if c in _TEXT
                  else T.TimestampNTZType() if c in _TIME else T.DoubleType())
    for c in cohort.FEATURE_COLUMNS if c != "text"])


class TablesOfStays(Tables):
    """The source tables as they are now, restricted to the rows that belong to
    ``stays`` (``subject_id``, ``hadm_id``, ``stay_id``)."""

    def __init__(self, spark: SparkSession, root: str, stays: DataFrame):
        super().__init__(spark, root)
        self._relations = {
            name: load_table(spark, root, name).join(stays.select(key), key, "left_semi")
            for name, key in SOURCE_KEYS.items()}


class RefreshTouchedPatients:
    """``foreachBatch`` callback keeping the feature table current.

    A batch holds the keys of newly arrived source rows. The feature rows of all
    patients behind them are built again from the current tables and stored as
    that epoch. A row whose stay has not arrived yet is found when it does.
    Sources only grow, so a feature row may change but never has to go.
    """

    def __init__(self, root: str, output: str):
        self.root = root
        self.features = KeyedChangelog(output, ["stay_id", "note_id"], FEATURE_SCHEMA)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        arrived = batch.distinct().checkpoint()
        stays = load_table(spark, self.root, "icustays", ["subject_id", "hadm_id", "stay_id"])
        touched = reduce(DataFrame.unionByName, [
            stays.join(arrived.where(F.col("key") == key).select(F.col("id").alias(key)), key, "left_semi")
                 .select("subject_id")
            for key in ("subject_id", "hadm_id", "stay_id")])
        theirs = stays.join(touched, "subject_id", "left_semi").checkpoint()
        self.features.write_batch(cohort.cohort_features(TablesOfStays(spark, self.root, theirs)), epoch_id)


def start_cohort_features(spark: SparkSession, root: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """The feature table kept current while rows of all its source tables stream in."""
    arrivals = reduce(DataFrame.unionByName, [
        stream_table(spark, root, name, max_files_per_trigger).select(
            F.lit(key).alias("key"), F.col(key).alias("id"))
        for name, key in SOURCE_KEYS.items()])
    writer = (arrivals.writeStream.foreachBatch(RefreshTouchedPatients(root, output))
                      .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_cohort_features(spark: SparkSession, root: str, output: str) -> DataFrame:
    """The maintained feature table, with the note text from its source table."""
    rows = KeyedChangelog(output, ["stay_id", "note_id"], FEATURE_SCHEMA).read(spark)
    texts = load_table(spark, root, "discharge", ["note_id", "text"]).groupBy("note_id").agg(
        F.max("text").alias("text"))
    return rows.join(texts, "note_id").select(*cohort.FEATURE_COLUMNS)
