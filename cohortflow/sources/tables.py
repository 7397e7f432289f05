"""Reading the clinical source tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Readers select only the columns a job needs, so Parquet column pruning
and predicate pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortflow.plans.clinical import LABS, VITALS

_MEASURES = {
    "vitals": ", ".join(f"{v} double" for v in VITALS),
    "labs": ", ".join(f"{lab}_min double, {lab}_max double" for lab in LABS),
}

# The columns of each table. Declared, so that no job reads file footers to find them.
SCHEMAS = {
    "patients": "subject_id bigint, gender string, anchor_age bigint, anchor_year bigint, "
                "anchor_year_group string, dod date",
    "admissions": "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
                  "deathtime timestamp_ntz, admission_type string, admission_location string, "
                  "discharge_location string, insurance string, language string, marital_status string, "
                  "race string, edregtime timestamp_ntz, hospital_expire_flag bigint",
    "icustays": "stay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string, "
                "last_careunit string, intime timestamp_ntz, outtime timestamp_ntz, los double",
    "transfers": "transfer_id bigint, subject_id bigint, hadm_id bigint, eventtype string, careunit string, "
                 "intime timestamp_ntz, outtime timestamp_ntz",
    "discharge": "note_id string, subject_id bigint, hadm_id bigint, note_type string, note_seq bigint, "
                 "charttime timestamp_ntz, storetime timestamp_ntz, text string",
    "vitalsign": f"subject_id bigint, stay_id bigint, charttime timestamp_ntz, {_MEASURES['vitals']}",
    "first_day_lab": f"stay_id bigint, subject_id bigint, {_MEASURES['labs']}",
    "first_day_weight": "stay_id bigint, subject_id bigint, weight double, weight_admit double, "
                        "weight_min double, weight_max double",
    "first_day_height": "stay_id bigint, subject_id bigint, height double",
    "charlson": "hadm_id bigint, subject_id bigint, age_score bigint, myocardial_infarct bigint, "
                "congestive_heart_failure bigint, diabetes_without_cc bigint, renal_disease bigint, "
                "charlson_comorbidity_index bigint",
    "oasis": "stay_id bigint, subject_id bigint, hadm_id bigint, oasis bigint, oasis_prob double, "
             "age_score bigint, gcs_score bigint",
    "score_events": "stay_id bigint, charttime timestamp_ntz, score_name string, score_value double",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table, optionally projected to ``columns``. A table that is not in
    ``SCHEMAS`` has the columns of its files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating-point columns.

    Missing measurements are NULL throughout; a NaN would otherwise poison
    averages and sort above every number.
    """
    targets = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)) and (
                targets is None or field.name in targets):
            out.append(f"nanvl({name}, CAST(NULL AS {field.dataType.simpleString()})) AS {name}")
        else:
            out.append(name)
    # One projection built from expression strings: a single call however
    # wide the table.
    return df.selectExpr(*out)


class Tables:
    """Lazy access to the source tables under one root folder.

    Each table's relation is created once (one file listing and footer read)
    and projected per use; projections still prune the scan's columns.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._relations: dict[str, DataFrame] = {}

    def __call__(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        if name not in self._relations:
            self._relations[name] = load_table(self.spark, self.root, name)
        df = self._relations[name]
        return df.select(*columns) if columns is not None else df
