"""Change data capture: load a fact table through a change journal for downstream systems."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from wardhouse.operators.constraints import filter_accepted, rejected
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.merges import apply_changes, mirror_changes
from wardhouse.plans import load
from wardhouse.plans.steps import Candidate, Change, run_steps
from wardhouse.sources.extracts import Tables
from wardhouse.sources.tables import Table
from wardhouse.warehouse.model import Fact, TableModel
from wardhouse.warehouse.store import Warehouse


def get_change_journal(warehouse: Warehouse, fact: Fact) -> Table:
    """Return a fact's change journal table: load date, action, keys, and old and new measure."""
    keys = [
        f"{name} {dtype}"
        for name, dtype in fact.columns.items()
        if name != fact.measure
    ]
    measures = [
        f"{prefix}_{fact.measure} {fact.columns[fact.measure]}"
        for prefix in ("old", "new")
    ]
    schema = ", ".join(["load_date date", "action string", *keys, *measures])
    return Table(warehouse.spark, f"{warehouse.folder}/{fact.name}_changes", schema)


def capture_changes(sources: Tables, warehouse: Warehouse, fact: Fact) -> Table:
    """Run pending loads for a fact and its dimensions; journal fact changes, then apply them."""
    tables = fact.with_parents
    journal = get_change_journal(warehouse, fact)
    history = load.ExtractHistory.of(sources, tables)
    warehouse.create()
    load.restate_late(history, warehouse, False, tables)
    for day in load.days_to_load(history, warehouse, tables):
        extracts = history.due_on(day)
        mirror = load.merge_candidates(extracts, warehouse, day, spare_facts=True)
        candidate = partial(_journal_and_apply_changes, warehouse, journal, day, mirror)
        pending = load.pending_steps(extracts, warehouse, day, tables)
        run_steps(warehouse, day, candidate, tables=pending)
    return journal


def _journal_and_apply_changes(
    warehouse: Warehouse,
    journal: Table,
    day: date,
    mirror: Candidate,
    model: TableModel,
) -> Change:
    """Return a ``Change`` that diffs, journals and updates only the months that differ."""

    def journal_and_apply(target: DataFrame, source: DataFrame) -> DataFrame:
        foreign_keys = list(model.constraints.foreign_keys)
        changes = mirror_changes(
            target, filter_accepted(source), model.key, foreign_keys, [model.measure]
        )
        changes = changes.selectExpr(f"DATE '{day}' AS load_date", "*")
        # Label by the table's starting commit count, so that a retry overwrites its own entries.
        entries = journal.draft(
            changes, f"after-{warehouse.tables[model.name].commit_count}"
        )
        journal.commit(entries, keep=journal.current.parts)
        merged = apply_changes(target, journal.read(entries), model.key)
        return union_by_name([merged, rejected(source)])

    return replace(mirror(model), apply=journal_and_apply)
