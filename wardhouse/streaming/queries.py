"""Entry points that replay a folder of source tables through each streaming job.

A replay writes all of a table's rows, unchanged, to an input directory in two batches. The stream
stops after the first batch and restarts from its checkpoint for the second. Except for the patient
extracts and the nightly pickup batches, which must stay in order, the batches overlap in event
time, so many records arrive late.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, unix_date, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wardhouse.intake.store import OperationalStore
from wardhouse.intake.visits import VISIT_KEY, ReferenceTables
from wardhouse.operators.lookups import lookup
from wardhouse.operators.numbering import is_new_key
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.session import create_scratch_folder
from wardhouse.sources.drops import read_drop_folder, restore_drop_folder
from wardhouse.sources.extracts import OPERATIONAL_SCHEMAS, SOURCE_SCHEMAS, Sources
from wardhouse.sources.tables import Table
from wardhouse.streaming import boards
from wardhouse.streaming.pickup import nightly_batch_date, start_pickup_stream
from wardhouse.warehouse.model import DIM_PATIENTS

# Starts a streaming query from an input stream, a target table and a checkpoint location.
StreamJob = Callable[[DataFrame, Table, str], StreamingQuery]


def stream_pickup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each nightly batch, patient files first, and return every visit line's outcome."""
    sources = Sources(spark, folder)
    store = OperationalStore(spark, create_scratch_folder(spark, "operational"))
    files = sources["drop_files"]
    batch_day = unix_date(nightly_batch_date("landed_at"))

    def start_query(stream: DataFrame, _: Table, checkpoint: str) -> StreamingQuery:
        return start_pickup_stream(stream, sources, store, checkpoint)

    lines = _replay_rows(
        files,
        start_query,
        store.sent_lines,
        batch_day < files.select(avg(batch_day)).scalar(),
    )
    emails = store.patients.read().selectExpr("patient_id", "email AS patient_email")
    return lookup(lines, emails, "patient_id").select(
        "file_path",
        "line_no",
        "site_id",
        "visit_ts",
        "patient_id",
        "charge",
        "resolved_on",
        "outcome",
        "patient_email",
    )


def stream_site_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reported visits and charges per site and day as files arrive."""
    totals = _create_scratch_table(spark, boards.SITE_TOTALS_SCHEMA)
    files = Sources(spark, folder)["drop_files"]
    return _replay_files(files, "visits", boards.total_site_days, totals)


def stream_log_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ETL log and count entries and errors per action and hour."""
    counts = _create_scratch_table(spark, boards.LOG_HOURS_SCHEMA)
    return _replay_rows(
        Sources(spark, folder)["etl_log"], boards.count_log_hours, counts
    )


def stream_job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track each job step's latest result from a history with duplicate and late-arriving rows."""
    sources = Sources(spark, folder)
    seen_steps = _create_scratch_table(spark, SOURCE_SCHEMAS["job_steps"])
    job = partial(boards.track_job_status, seen=seen_steps, jobs=sources["etl_jobs"])
    return _replay_rows(
        sources["job_steps"], job, _create_scratch_table(spark, boards.JOB_BOARD_SCHEMA)
    )


def _create_scratch_table(spark: SparkSession, schema: str) -> Table:
    return Table(spark, create_scratch_folder(spark, "stream-table"), schema)


def _split_into_batches(
    df: DataFrame, in_first_batch: Column | None = None
) -> list[DataFrame]:
    if in_first_batch is None:
        in_first_batch = xxhash64(*df.columns) < 0
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]


def _replay_files(
    files: DataFrame, feed: str, job: StreamJob, target: Table
) -> DataFrame:
    work_dir = create_scratch_folder(target.spark, "stream")
    for batch in _split_into_batches(files):
        restore_drop_folder(batch, f"{work_dir}/inbox")
        stream = read_drop_folder(
            target.spark, f"{work_dir}/inbox", feed, streaming=True
        )
        job(stream, target, f"{work_dir}/checkpoint").awaitTermination()
    return target.read()


def _replay_rows(
    df: DataFrame, job: StreamJob, target: Table, in_first_batch: Column | None = None
) -> DataFrame:
    work_dir = create_scratch_folder(target.spark, "stream")
    for batch in _split_into_batches(df, in_first_batch):
        batch.write.parquet(f"{work_dir}/inbox", mode="append")
        stream = target.spark.readStream.schema(df.schema).parquet(f"{work_dir}/inbox")
        job(stream, target, f"{work_dir}/checkpoint").awaitTermination()
    return target.read()
