"""Run each job end to end, from a folder of source tables into a new scratch folder.

Each function returns the job's output, so it can serve as a dry run on real input.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, pmod

from wardhouse.functions.numeric import sum_money
from wardhouse.intake.store import OperationalStore
from wardhouse.operators.frames import union_by_name, union_labelled
from wardhouse.operators.numbering import is_new_key
from wardhouse.operators.snapshots import (
    EXTRACT_DATE,
    get_extract_by_date,
    get_latest_extract,
)
from wardhouse.plans.intake import run_intake
from wardhouse.plans.nightly import run_nightly_pipeline
from wardhouse.plans.upkeep import archive_history, consolidate_patients, history_day
from wardhouse.session import (
    run_concurrently,
    materialise,
    releasing_shuffles,
    create_scratch_folder,
)
from wardhouse.sources.database import SCHEDULING_PREFIX, Database
from wardhouse.sources.drops import restore_drop_folder
from wardhouse.sources.extracts import Sources
from wardhouse.sources.tables import Table
from wardhouse.warehouse.history import (
    find_restated_versions,
    aggregate_visits_by_version,
)
from wardhouse.warehouse.model import DIM_DATES, DIM_PATIENTS, TABLES, TableModel
from wardhouse.warehouse.store import ReplayedWarehouse, Warehouse
from wardhouse.warehouse.views import register_views, save_views

_PUBLISHED_SCHEMA = (
    "load_date date, collection string, file_format string, clinic_name string, row_count bigint, "
    "name_count bigint, measure_total decimal(38,4)"
)
_COUNTED_NAME_COLUMNS = {
    "DoctorsShifts": "doctor_full_name",
    "PatientsVisits": "patient_full_name",
}

# Maps each stored view to its grouping column and the column to sum.
_VIEW_TOTALS = {
    "job_history_top": ("run_status", "duration_seconds"),
    "log_view": ("etl_date", "0"),
    "row_counts": ("table_name", "row_count"),
}
_STORAGE_TIERS = ("live", "archive")
_APPEND_COUNT = 3
_STEP_COLUMNS = ("load_date", "step_no", "table_name", "row_count", "measure_total")


def intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all site files and return the visits table with inserted rows flagged."""
    sources = Sources(spark, folder)
    scratch_folder = create_scratch_folder(spark, "intake")
    store = OperationalStore(spark, f"{scratch_folder}/operational")
    restore = partial(
        restore_drop_folder, sources["drop_files"], f"{scratch_folder}/drops"
    )
    run_concurrently(spark, [restore, partial(store.start_from, sources)])
    initial_visits = store.visits.read()
    run_intake(f"{scratch_folder}/drops", sources, store)
    return store.visits.read().withColumn(
        "inserted", is_new_key(initial_visits, "visit_id")
    )


def patient_consolidation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate patient records and return the patients with record and visit totals."""
    store = OperationalStore(spark, create_scratch_folder(spark, "operational"))
    store.start_from(Sources(spark, folder))
    consolidate_patients(store)
    metric_rows = union_by_name(
        [
            store.patient_map.read().selectExpr(
                "kept_patient_id AS patient_id", "1 AS record"
            ),
            store.visits.read().selectExpr("patient_id", "1 AS visit", "charge"),
            store.removed_visits.read().selectExpr("patient_id", "1 AS dropped"),
        ]
    )
    totals = metric_rows.groupBy("patient_id").agg(
        count("record").alias("record_count"),
        count("visit").alias("visit_count"),
        sum_money("charge").alias("charge_total"),
        count("dropped").alias("dropped_visits"),
    )
    return store.patients.read().join(totals, "patient_id")


def history_archive_job(
    spark: SparkSession,
    folder: str,
    cutoffs: tuple[date, ...] = (date(2024, 6, 10), date(2024, 6, 17)),
) -> DataFrame:
    """Archive the log and run history up to each cutoff, and count rows by storage tier and day."""
    sources = Sources(spark, folder)
    scratch_folder = create_scratch_folder(spark, "history")

    def archive_table(name: str) -> tuple[str, DataFrame]:
        df = sources[name]
        tiers = {
            tier: Table(spark, f"{scratch_folder}/{tier}/{name}", df.schema)
            for tier in _STORAGE_TIERS
        }
        for batch in range(_APPEND_COUNT):
            tiers["live"].append(
                df.filter(pmod(F.hash(*df), lit(_APPEND_COUNT)) == batch)
            )
        for cutoff in cutoffs:
            archive_history(tiers["live"], tiers["archive"], cutoff)
        stored = union_labelled(
            {tier: table.read() for tier, table in tiers.items()}, "place"
        )
        return name, stored.select("place", history_day(df).alias("row_day"), "job_id")

    tables = run_concurrently(
        spark, [partial(archive_table, name) for name in ("etl_log", "job_steps")]
    )
    return (
        union_labelled(dict(tables), "table_name")
        .groupBy("table_name", "place", "row_day")
        .agg(count("*").alias("row_count"), count_distinct("job_id").alias("job_count"))
    )


def _profile_extracts(extracts: DataFrame, model: TableModel) -> DataFrame:
    """Return each extract's row count, null count, total text length and latest timestamp."""
    dtypes = extracts.drop(EXTRACT_DATE).dtypes
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name, _ in dtypes)
    length_terms = "".join(
        f" + ifnull(length({name}), 0)" for name, dtype in dtypes if dtype == "string"
    )
    timestamp_column = next(
        (name for name, dtype in dtypes if dtype == "timestamp_ntz"), "NULL"
    )
    return extracts.groupBy(col(EXTRACT_DATE).alias("load_date")).agg(
        lit(model.name).alias("table_name"),
        lit(model.source).alias("source_table"),
        expr("count(*) AS landed_rows"),
        expr(f"sum({null_count_expr}) AS null_cells"),
        expr(f"sum(0L{length_terms}) AS text_length"),
        expr(f"max(CAST({timestamp_column} AS timestamp_ntz)) AS last_ts"),
    )
