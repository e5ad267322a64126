"""Nightly incremental ingestion of new site files, with every line accounted for.

Each file is assigned to the first 01:00 run after it landed. Nightly batches must arrive complete
and in chronological order. A micro-batch may span any number of nights and is merged in one pass,
with the same result as merging each night in sequence, patients before visits. Lines with
unresolved references stay pending in ``sent_lines`` and are retried in every micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from wardhouse.intake import patients, visits
from wardhouse.intake.staging import screen_patient_lines, screen_visit_lines
from wardhouse.intake.store import WAITING, OperationalStore
from wardhouse.intake.visits import VISIT_KEY, ReferenceTables
from wardhouse.operators.constraints import filter_accepted, rejected, flag_rejects
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.lookups import flag_match, lookup
from wardhouse.operators.merges import upsert_in_turns
from wardhouse.operators.numbering import assign_surrogate_keys
from wardhouse.session import run_concurrently, cut_lineage
from wardhouse.sources.buckets import AffectedBuckets
from wardhouse.sources.extracts import Tables
from wardhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    batch_label,
    has_taken,
    start_stream,
)


def nightly_batch_date(landed_at: str) -> Column:
    """Return the date of the first 01:00 run strictly after ``landed_at``."""
    return expr(f"date({landed_at} + INTERVAL 23 HOURS)")


def start_pickup_stream(
    files: DataFrame,
    sources: Tables,
    store: OperationalStore,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge a stream of site files into the store's patients and visits tables.

    ``sources`` provides the sites, doctors and procedures, and seeds patients and visits on the
    first run. Every visit line is written to either ``store.sent_lines`` or its quarantine.
    """
    store.start_from(sources)
    return start_stream(
        files, partial(_process_batch, sources, store), checkpoint, trigger
    )


def _process_batch(
    sources: Tables, store: OperationalStore, files: DataFrame, batch_id: int
) -> None:
    """Process a micro-batch, committing line outcomes first so that a replay reuses them."""
    label = batch_label(files, batch_id)
    if not has_taken(store.patients, label):
        with store.log.step("patients"):
            _merge_patients_and_classify_lines(sources, store, files, label)
    if not has_taken(store.visits, label):
        with store.log.step("visits"):
            inserts_df = store.sent_lines.read_parts([label]).filter(
                "outcome = 'inserted'"
            )
            keyed_df = assign_surrogate_keys(
                inserts_df, store.visits.read(), "visit_id", visits.SENT_ORDER
            )
            store.visits.append(keyed_df, batch=label)
    store.patients.tidy()
    store.sent_lines.tidy()


def _merge_patients_and_classify_lines(
    sources: Tables, store: OperationalStore, files: DataFrame, label: str
) -> None:
    batch_dates_df, patient_lines_df, visit_lines_df = run_concurrently(
        store.spark,
        [
            partial(cut_lineage, df)
            for df in (
                files.select(
                    "file_path", nightly_batch_date("landed_at").alias("night")
                ),
                screen_patient_lines(files),
                screen_visit_lines(files),
            )
        ],
    )
    validated_df = patients.screen_identity(
        lookup(filter_accepted(patient_lines_df), batch_dates_df, "file_path")
    )
    incoming_df = filter_accepted(validated_df)
    existing_df = store.patients.read()
    buckets = AffectedBuckets(store.patients, patients.IDENTITY, incoming_df)
    upsert_result = upsert_in_turns(
        buckets.read(),
        incoming_df,
        "patient_id",
        patients.IDENTITY,
        patients.ADDRESS,
        turn="night",
        order_by=patients.SENT_ORDER,
        keys_after=existing_df,
    )
    reject_sources = [
        patient_lines_df,
        validated_df,
        flag_rejects(upsert_result.conflicts, lit("address: conflict")),
    ]
    new_patients_df = upsert_result.inserted.selectExpr(
        "patient_id", "night AS registered_on"
    )
    reference_tables = ReferenceTables.latest(
        sources, union_by_name([existing_df, new_patients_df])
    )

    def commit_line_outcomes() -> None:
        if not has_taken(store.sent_lines, label):
            lines_df = _with_pending_lines(
                store,
                lookup(filter_accepted(visit_lines_df), batch_dates_df, "file_path"),
                batch_dates_df,
            )
            classified_df = _classify_lines(
                lookup(lines_df, new_patients_df, "patient_id"),
                reference_tables,
                store.visits.read(),
            )
            partition_col = expr(
                f"if(resolved_on IS NULL, '{WAITING}', 'resolved') AS part"
            )
            outcomes_df = union_by_name([classified_df, rejected(visit_lines_df)])
            draft = store.sent_lines.draft_by(
                outcomes_df, partition_col, label
            ).renamed("resolved", label)
            retained_labels = store.sent_lines.current.parts.keys() - {WAITING}
            store.sent_lines.commit(draft, keep=retained_labels, batch=label)

    patients_df = union_by_name(
        [upsert_result.known, upsert_result.inserted, *map(rejected, reject_sources)]
    )
    draft, _ = run_concurrently(
        store.spark, [partial(buckets.draft, patients_df, label), commit_line_outcomes]
    )
    buckets.commit(draft, batch=label)


def _with_pending_lines(
    store: OperationalStore, lines_df: DataFrame, batch_dates_df: DataFrame
) -> DataFrame:
    """Add previously unresolved lines to the batch, assigning them to its earliest night."""
    pending_df = (
        store.sent_lines.read_parts([WAITING])
        .select(lines_df.drop("night").columns)
        .distinct()
    )
    return lines_df.unionByName(
        pending_df.withColumn("night", batch_dates_df.select(F.min("night")).scalar())
    )


def _classify_lines(
    lines_df: DataFrame, reference_tables: ReferenceTables, existing_df: DataFrame
) -> DataFrame:
    """Return one row per line and site, with its ``outcome`` and the night it first resolved."""
    attempted_df = cut_lineage(visits.resolve_staged_lines(lines_df, reference_tables))
    resolved_df = attempted_df.filter("outcome = 'resolved'").withColumn(
        "resolved_on", greatest("night", "registered_on")
    )
    earliest_df = resolved_df.groupBy(*VISIT_KEY).agg(
        F.min("resolved_on").alias("first_night")
    )
    earliest_df = flag_match(
        earliest_df,
        visits.filter_to_staged_dates(existing_df, resolved_df),
        VISIT_KEY,
        "is_stored",
    )
    outcome = expr("if(is_stored OR first_night < resolved_on, 'known', 'inserted')")
    classified_df = lookup(resolved_df, earliest_df, VISIT_KEY).withColumn(
        "outcome", outcome
    )
    return union_by_name([classified_df, attempted_df.filter("outcome != 'resolved'")])
