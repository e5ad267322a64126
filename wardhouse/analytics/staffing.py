"""Compare shifts from the scheduling system with visits from the patient system.

A *duty interval* is the time range of a worked shift. It lasts at most one day, and the number of
distinct intervals per day is bounded by the number of shift patterns. This keeps every collected
array and window partition small, even for a doctor with a very large number of bookings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    floor,
    hour,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    timestamp_diff,
    unix_date,
    when,
)

from wardhouse.functions import ColumnOrName
from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import (
    SECONDS_PER_DAY,
    add_seconds,
    to_calendar_date,
    month_id,
    seconds_since_midnight,
)
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.lookups import lookup
from wardhouse.operators.periods import count_overlaps
from wardhouse.warehouse.facts import site_to_clinic_id
from wardhouse.warehouse.model import DIM_DATES, FACT_DOCTOR_SHIFTS, FACT_VISITS
from wardhouse.warehouse.store import StarSchema

_DAYS_PER_SWEEP = 32


def build_duty_intervals(doctor_shifts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Convert ``doctor_shifts`` rows without nulls to ``[starts_at, ends_at)`` intervals.

    Duplicates are kept. A shift ends on the next day unless its end time is after its start time.
    """
    start = seconds_since_midnight("shift_start")
    end = seconds_since_midnight("shift_end")
    shift_patterns = shifts.select(
        "shift_id",
        start.alias("start_second"),
        when(end > start, end).otherwise(end + SECONDS_PER_DAY).alias("end_second"),
    )
    return lookup(doctor_shifts.dropna(), shift_patterns, "shift_id", "inner").select(
        "doctor_shift_id",
        "doctor_id",
        "clinic_id",
        add_seconds(to_calendar_date("shift_date"), "start_second").alias("starts_at"),
        add_seconds(to_calendar_date("shift_date"), "end_second").alias("ends_at"),
    )


def compute_doctor_productivity(star: StarSchema) -> DataFrame:
    """Compute monthly visits, charges, shifts, hours worked and charge per hour for each doctor."""
    doctor_month_grain = (
        "doctor_id",
        month_id("full_date").alias("month_id"),
        "doctor_full_name",
    )
    charge_per_hour = expr("try_divide(double(charge_total), hours_worked)")
    return _aggregate_facts(star, doctor_month_grain).withColumn(
        "charge_per_hour", charge_per_hour
    )


def compute_daily_activity(star: StarSchema) -> DataFrame:
    """Join the date dimension to daily totals from both fact tables, zero-filling inactive days."""
    totals = _aggregate_facts(star, [DIM_DATES.key])
    return star[DIM_DATES.name].join(totals, DIM_DATES.key, "left").fillna(0)


def find_uncovered_visits(visits: DataFrame, duty_intervals: DataFrame) -> DataFrame:
    """Find visits whose doctor wasn't on duty at the clinic, labelled ``other_clinic`` or ``off_duty``."""
    intervals_by_day = duty_intervals.withColumn(
        "day",
        explode(sequence(to_calendar_date("starts_at"), to_calendar_date("ends_at"))),
    )

    def group_intervals(keys: list[str]) -> DataFrame:
        distinct_intervals = collect_set(struct("starts_at", "ends_at"))
        return intervals_by_day.groupBy(*keys).agg(distinct_intervals.alias("spans"))

    billed_visits = visits.dropna(subset=["visit_ts", "site_id", "doctor_id"]).select(
        "visit_id",
        "doctor_id",
        site_to_clinic_id("site_id").alias("clinic_id"),
        "visit_ts",
        to_calendar_date("visit_ts").alias("day"),
    )
    on_duty = (
        "exists(spans, span -> span.starts_at <= visit_ts AND visit_ts < span.ends_at)"
    )
    same_clinic_keys = ["doctor_id", "day", "clinic_id"]
    any_clinic_keys = ["doctor_id", "day"]
    uncovered = (
        lookup(billed_visits, group_intervals(same_clinic_keys), same_clinic_keys)
        .filter(f"{on_duty} IS NOT TRUE")
        .drop("spans")
    )
    return lookup(
        uncovered, group_intervals(any_clinic_keys), any_clinic_keys, like=billed_visits
    ).selectExpr(
        "visit_id",
        "doctor_id",
        "clinic_id",
        "visit_ts",
        f"if({on_duty}, 'other_clinic', 'off_duty') AS reason",
    )


def find_double_bookings(duty_intervals: DataFrame) -> DataFrame:
    """Find overlapping duty intervals for the same doctor and flag overlaps at another clinic."""
    bookings = duty_intervals.distinct()
    interval_keys = ["doctor_id", "clinic_id", "starts_at", "ends_at"]
    # Count overlaps in buckets of a few weeks. Boundary intervals also go in the adjacent bucket.
    previous_day_bucket, start_bucket, next_day_bucket = (
        floor((unix_date(to_calendar_date("starts_at")) + offset) / _DAYS_PER_SWEEP)
        for offset in (-1, 0, 1)
    )
    buckets = explode(array_distinct(array(previous_day_bucket, next_day_bucket)))
    bucketed_intervals = (
        bookings.groupBy(*interval_keys).count().withColumn("sweep", buckets)
    )
    partition_keys = {
        "overlap_count": ["doctor_id", "sweep"],
        "at_same_clinic": ["doctor_id", "sweep", "clinic_id"],
    }
    overlap_counts = count_overlaps(
        bucketed_intervals, "starts_at", "ends_at", "count", partition_keys
    )
    overlaps = overlap_counts.filter(
        (col("sweep") == start_bucket) & (col("overlap_count") > 0)
    )
    return lookup(
        bookings, overlaps, interval_keys, "inner", like=duty_intervals
    ).selectExpr(
        "doctor_shift_id",
        "doctor_id",
        "starts_at",
        "ends_at",
        "overlap_count",
        "overlap_count > at_same_clinic AS other_clinic",
    )


def compute_hourly_coverage(visits: DataFrame, duty_intervals: DataFrame) -> DataFrame:
    """Count doctors on duty and visits for each clinic and clock hour that has either.

    A doctor's day is shuffled as one row with a bitmask of hours, which also deduplicates double
    bookings. An interval's bits beyond the first 24 belong to the next day.
    """
    midnight = to_calendar_date("starts_at").cast("timestamp_ntz")
    last_hour = timestamp_diff("HOUR", midnight, add_seconds("ends_at", lit(-1))).cast(
        "int"
    )
    daily_bitmasks = array(col("bits") % (1 << 24), shiftright("bits", 24))
    staffed_hours = (
        duty_intervals.withColumn("last_hour", last_hour)
        .withColumn("bits", expr("(2L << last_hour) - (1L << hour(starts_at))"))
        .select("*", posexplode(daily_bitmasks).alias("days_on", "hours"))
        .filter("hours != 0")
        .groupBy(
            "clinic_id",
            date_add(to_calendar_date("starts_at"), "days_on").alias("day"),
            "doctor_id",
        )
        .agg(bit_or("hours").alias("hours"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .filter("getbit(hours, hour) = 1")
    )
    visit_hours = visits.dropna(subset=["visit_ts", "site_id"]).select(
        site_to_clinic_id("site_id").alias("clinic_id"),
        to_calendar_date("visit_ts").alias("day"),
        hour("visit_ts").alias("hour"),
    )
    return (
        union_by_name([staffed_hours, visit_hours])
        .groupBy("clinic_id", "day", "hour")
        .agg(count("doctor_id").alias("doctors_on_duty"), count("*").alias("row_count"))
        .select(
            "clinic_id",
            add_seconds("day", col("hour") * 3600).alias("hour_start"),
            "doctors_on_duty",
            expr("row_count - doctors_on_duty AS visit_count"),
        )
    )


def _aggregate_facts(star: StarSchema, grain: Sequence[ColumnOrName]) -> DataFrame:
    """Aggregate both fact tables to a common grain, using a union to avoid join fan-out."""
    facts = (FACT_VISITS, FACT_DOCTOR_SHIFTS)
    combined_facts = union_by_name(
        star.wide(fact).select(*grain, fact.measure) for fact in facts
    )
    return combined_facts.groupBy(combined_facts.columns[: len(grain)]).agg(
        count("charge").alias("visit_count"),
        sum_money("charge", 4).alias("charge_total"),
        count("hours_worked").alias("shift_count"),
        expr("coalesce(sum(hours_worked), 0) AS hours_worked"),
    )
