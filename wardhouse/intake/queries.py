"""Intake steps and audits, run as queries on the archived site files in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.intake import audits, visits
from wardhouse.intake.visits import ReferenceTables
from wardhouse.operators.constraints import filter_accepted
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.session import create_scratch_folder
from wardhouse.sources.drops import read_lines
from wardhouse.sources.extracts import OPERATIONAL_SCHEMAS, Sources
from wardhouse.sources.tables import Table


def read_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the data lines of both feeds using each file's header, keeping lineage columns."""
    return read_lines(Sources(spark, folder)["drop_files"]).drop("line")


def intake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejected, unresolved, already stored and new lines in each visit file."""
    sources = Sources(spark, folder)
    visits_df = get_latest_extract(sources["visits"])
    return audits.reconcile_lines(
        sources["drop_files"], visits_df, ReferenceTables.latest(sources)
    )


def drop_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each site's daily visit file as on time for the nightly run, late or missing."""
    return audits.detect_delivery_gaps(Sources(spark, folder)["drop_files"])


def drop_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the headers each site has sent, with their date ranges and missing required columns."""
    return audits.detect_header_drift(Sources(spark, folder)["drop_files"])
