"""The intake job: ingest site files into the operational patient and visit tables."""

from __future__ import annotations

from wardhouse.intake.patients import sync_patients
from wardhouse.intake.staging import screen_patient_lines, screen_visit_lines
from wardhouse.intake.store import OperationalStore
from wardhouse.intake.visits import ReferenceTables, get_new_visits
from wardhouse.monitoring.load_log import LoadLog
from wardhouse.session import run_concurrently
from wardhouse.sources.drops import read_drop_folder
from wardhouse.sources.extracts import Tables


def run_intake(
    drop_folder: str,
    sources: Tables,
    store: OperationalStore,
    log: LoadLog | None = None,
) -> None:
    """Stage every file under the drop folder, then merge the staged patients and visits.

    Patients are merged first, so that a visit can reference a patient from the same batch.
    ``sources`` provides the sites, doctors and procedures, and seeds the patients and visits on the
    first run. Invalid lines are quarantined by the table that rejected them. Rerunning on the same
    files changes neither operational table. Each merge is recorded in ``log``, which defaults to
    the store's log.
    """
    log = log or store.log
    store.start_from(sources)
    files = read_drop_folder(store.spark, drop_folder)

    def ingest_patients() -> None:
        with log.step("patients"):
            staged = store.staged_patients.replace(screen_patient_lines(files)).read()
            store.patients.replace(sync_patients(store.patients.read(), staged))

    def stage_visits() -> None:
        store.staged_visits.replace(screen_visit_lines(files))

    run_concurrently(store.spark, [ingest_patients, stage_visits])
    with log.step("visits"):
        reference_tables = ReferenceTables.latest(
            sources, patients=store.patients.read()
        )
        store.visits.append(
            get_new_visits(
                store.visits.read(), store.staged_visits.read(), reference_tables
            )
        )
