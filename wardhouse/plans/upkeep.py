"""Table maintenance jobs: archiving, compaction and patient deduplication."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, max_by, min_by, struct

from wardhouse.functions.temporal import to_calendar_date, parse_packed_date
from wardhouse.intake.patients import ADDRESS, IDENTITY
from wardhouse.intake.store import WAITING, OperationalStore
from wardhouse.intake.visits import VISIT_KEY
from wardhouse.operators.lookups import lookup
from wardhouse.quality.identity import resolve_identities
from wardhouse.session import run_concurrently, materialise
from wardhouse.sources.tables import COMPACTED_PREFIX, Table


def history_day(df: DataFrame) -> Column:
    """Return the date of a log entry or step run, or null if it is missing or invalid."""
    return (
        to_calendar_date("logged_at")
        if "logged_at" in df.columns
        else parse_packed_date("run_date")
    )


def archive_history(live: Table, archive: Table, cutoff: date) -> None:
    """Move log or run history rows dated before ``cutoff`` to the archive, and compact the rest.

    Undated rows stay in the live table, and previously archived rows aren't rewritten. If the job
    fails between its two commits, it is safe to rerun: it overwrites the rows it already archived.
    """
    df, parts = live.read(), live.current.parts
    is_before_cutoff = (history_day(df) < lit(cutoff)).eqNullSafe(True)
    # The live table's first folder stays the same until this job's second commit replaces it.
    label = next(iter(parts.values()), None)
    if label in archive.current.parts or not df.filter(is_before_cutoff).isEmpty():
        archive_draft = archive.draft(
            df.filter(is_before_cutoff).hint("rebalance"), label
        )
        archive.commit(archive_draft, keep=archive.current.parts)
    elif len(parts) < 2:
        return
    live.replace(df.filter(~is_before_cutoff).hint("rebalance"), **live.current.notes)
    live.tidy()
    archive.tidy()


def compact_store(store: OperationalStore) -> None:
    """Compact the folders that intake and pickup have added to each table since the last call.

    Seed rows and previously compacted rows aren't rewritten. Nor are the pending lines and those
    of the last batch, which a pickup reads when it resumes.
    """

    def compact_table(table: Table) -> None:
        parts = table.current.parts
        metadata = table.current.notes
        compacted_labels = [
            label for label in parts if label.startswith(COMPACTED_PREFIX)
        ]
        table.compact(keep={"all", *compacted_labels, WAITING, metadata.get("batch")})
        table.tidy()

    tables = (store.visits, store.sent_lines, store.log.table)
    run_concurrently(store.spark, [partial(compact_table, table) for table in tables])


def consolidate_patients(store: OperationalStore) -> None:
    """Merge duplicate patient records, then remap and deduplicate their visits.

    The record with the lowest id survives and takes the address of the one with the highest id.
    Among visits that are duplicates after remapping, the lowest id survives. ``patient_map`` maps
    every old id to its surviving id, and removed rows are archived with their surviving id.
    Patients are committed last, so the job is safe to rerun after a failure.
    """
    patients = store.patients.read()
    id_map = resolve_identities(patients).selectExpr(
        "patient_id", "person_id AS kept_patient_id"
    )
    id_map = materialise(id_map, "kept-ids")
    mapped_patients = patients.join(id_map, "patient_id")
    visits = materialise(
        _remap_and_flag_duplicate_visits(store.visits.read(), id_map), "moved-visits"
    )

    def archive_removed_rows(table: Table, df: DataFrame, source: Table) -> None:
        # Label by the source's starting commit count, so that a retry overwrites its own rows.
        table.commit(
            table.draft(df, f"after-{source.commit_count}"), keep=table.current.parts
        )

    duplicate_patients = mapped_patients.filter("patient_id != kept_patient_id")
    duplicate_visits = visits.filter("is_copy")
    run_concurrently(
        store.spark,
        [
            partial(
                store.patient_map.replace,
                _merge_id_maps(store.patient_map.read(), id_map),
            ),
            partial(
                archive_removed_rows,
                store.removed_patients,
                duplicate_patients,
                store.patients,
            ),
            partial(
                archive_removed_rows,
                store.removed_visits,
                duplicate_visits,
                store.visits,
            ),
        ],
    )
    merged_patients = mapped_patients.groupBy("kept_patient_id").agg(
        min_by(struct("patient_id", *IDENTITY), "patient_id").alias("first"),
        max_by(struct(*ADDRESS), "patient_id").alias("last"),
    )
    store.visits.replace(visits.filter("NOT is_copy"))
    store.patients.replace(merged_patients.select("first.*", "last.*"))
    for table in (store.patient_map, store.visits, store.patients):
        table.tidy()


def _remap_and_flag_duplicate_visits(visits: DataFrame, id_map: DataFrame) -> DataFrame:
    """Remap visits to surviving patients; set ``is_copy`` and ``kept_visit_id`` on duplicates."""
    remapped = lookup(visits, id_map, "patient_id").withColumn(
        "patient_id", coalesce("kept_patient_id", "patient_id")
    )
    duplicate_keys = (
        remapped.filter("kept_patient_id IS NOT NULL")
        .groupBy(*VISIT_KEY)
        .agg(F.min("visit_id").alias("kept_visit_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup(remapped, materialise(duplicate_keys, "repeated-visits"), VISIT_KEY)
    return joined.withColumn("is_copy", expr("(visit_id > kept_visit_id) IS TRUE"))


def _merge_id_maps(previous_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Extend the new map with ids removed by earlier runs, remapped to their current survivors."""
    removed = previous_map.join(new_map, "patient_id", "anti")
    remapped = lookup(
        removed, new_map.toDF("kept_patient_id", "now"), "kept_patient_id"
    )
    return new_map.union(
        remapped.select("patient_id", coalesce("now", "kept_patient_id"))
    )
