"""Slowly changing dimensions: overwriting (Type 1) and versioned (Type 2).

Each policy can ``merge`` one extract into the stored dimension, as a nightly load does, or
``replay`` all extracts in a single pass, which gives the same result without a load per extract.

Both take validated extracts with one row per id and ``extract_date``. A rejected row changes
nothing, and its member isn't treated as missing. String comparisons ignore case and trailing
spaces.

A merge joins the dimension and the extract twice: to assign keys to new rows, and to update
existing ones. Given a ``cache_stack``, it repartitions large inputs once for both joins and
persists them until the stack is closed.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    first,
    lag,
    lead,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wardhouse.functions.conditions import comparable_struct
from wardhouse.functions.text import mark_deleted
from wardhouse.operators.constraints import filter_accepted, is_rejected
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.numbering import assign_surrogate_keys, number_rows
from wardhouse.operators.skew import fits_broadcast
from wardhouse.operators.snapshots import (
    EXTRACT_DATE,
    all_extract_dates,
    history_window,
    with_tombstones,
)


@dataclass(frozen=True)
class ScdType1:
    """SCD Type 1: one row per member, with all ``tracked`` columns overwritten when any changes.

    ``frozen`` columns keep their initial value. The optional ``marked`` column gets a soft-delete
    marker when the member is missing from an extract. Members are never physically deleted.
    """

    key: str
    id_column: str
    tracked: tuple[str, ...]
    frozen: tuple[str, ...] = ()
    marked: str | None = None

    def merge(
        self,
        dim_df: DataFrame,
        extract_df: DataFrame,
        as_of: date,
        cache_stack: ExitStack | None = None,
    ) -> DataFrame:
        """Upsert one extract. New members get the next surrogate keys, in id order."""
        dim_df, extract_df = _copartition_by_id(
            dim_df, extract_df, self.id_column, cache_stack
        )
        attributes = (*self.frozen, *self.tracked)
        incoming_df = extract_df.select(self.id_column, self._event().alias("_event"))
        member = self._after(struct(*attributes), col("_event"), dim_df.schema)
        updated_df = (
            dim_df.join(incoming_df, self.id_column, "left")
            .select(self.key, self.id_column, member.alias("_member"))
            .select(self.key, self.id_column, "_member.*")
        )
        new_df = (
            filter_accepted(extract_df)
            .select(self.id_column, *attributes)
            .join(dim_df, self.id_column, "anti")
        )
        return updated_df.unionByName(
            assign_surrogate_keys(new_df, dim_df, self.key, [self.id_column])
        )

    def replay(self, extracts_df: DataFrame) -> DataFrame:
        """Rebuild the members from all extracts, with insert dates but without surrogate keys."""
        schema = extracts_df.schema
        member_type = StructType(
            [schema[name] for name in (*self.frozen, *self.tracked)]
        )
        events = collect_set(struct(EXTRACT_DATE, self._event()))
        history_df = (
            extracts_df.groupBy(self.id_column)
            .agg(
                F.min(when(~is_rejected(), col(EXTRACT_DATE))).alias("inserted_on"),
                map_from_entries(events).alias("_events"),
            )
            .filter("inserted_on IS NOT NULL")
            .withColumn("_dates", all_extract_dates(extracts_df))
        )
        member = aggregate(
            expr("transform(_dates, day -> _events[day])"),
            lit(None).cast(member_type.simpleString()),
            lambda acc, event: self._after(acc, event, schema),
        )
        members_df = history_df.withColumn("_member", member)
        return members_df.select(self.id_column, "_member.*", "inserted_on")

    def with_keys(self, replayed_df: DataFrame) -> DataFrame:
        """Assign replayed members the same surrogate keys that incremental merges would."""
        return number_rows(replayed_df, self.key, ["inserted_on", self.id_column]).drop(
            "inserted_on"
        )

    @property
    def identity(self) -> list[str]:
        """The join keys that match a replayed row to a stored one."""
        return [self.id_column]

    def _event(self) -> Column:
        """Build the event struct for an extract row; ``sent`` is null if the row was rejected."""
        payload = when(~is_rejected(), struct(*self.frozen, *self.tracked))
        return struct(payload.alias("sent"))

    def _after(self, member: Column, event: Column, schema: StructType) -> Column:
        """Apply an event to a member and return its new state.

        ``member`` is null until inserted. ``event`` is null if the member isn't in the extract.
        """
        incoming, if_missing = event["sent"], member
        if self.marked:
            if_missing = member.withField(
                self.marked, mark_deleted(member[self.marked])
            )
        updated = incoming
        for name in self.frozen:
            updated = updated.withField(name, member[name])
        old, new = (
            comparable_struct(schema, self.tracked, row) for row in (member, incoming)
        )
        return (
            when(event.isNull(), if_missing)
            .when(member.isNull(), incoming)
            .when(incoming.isNotNull() & (old != new), updated)
            .otherwise(member)
        )


@dataclass(frozen=True)
class ScdType2:
    """SCD Type 2: one row per version of a member, valid from ``start_date`` up to ``end_date``.

    A change in a ``tracked`` column closes the current version and opens another. A member that is
    missing from an extract is closed, and gets a new version if it reappears.

    ``match_closed`` enables the legacy behaviour, which also compares rows with closed versions. A
    member that reverts to earlier values then has no current version, and each load updates the
    end date of every version that it doesn't match. It exists for migration parity checks.
    """

    key: str
    id_column: str
    tracked: tuple[str, ...]
    match_closed: bool = False

    def merge(
        self,
        dim_df: DataFrame,
        extract_df: DataFrame,
        as_of: date,
        cache_stack: ExitStack | None = None,
    ) -> DataFrame:
        """Merge one extract. New versions get the next surrogate keys, in id order."""
        tracked_values = comparable_struct(dim_df.schema, self.tracked)
        in_scope = lit(True) if self.match_closed else col("is_current") == 1
        target_df = dim_df.filter(in_scope)
        history_df = dim_df.filter(~in_scope.eqNullSafe(True))
        target_df, extract_df = _copartition_by_id(
            target_df, extract_df, self.id_column, cache_stack
        )
        effective_date = expr(f"DATE '{as_of}'")
        incoming_df = extract_df.select(
            self.id_column,
            is_rejected().alias("_rejected"),
            tracked_values.alias("_values"),
        )
        is_unchanged = col("_rejected") | (col("_values") == tracked_values)
        should_close = ~is_unchanged.eqNullSafe(True)
        updated_df = target_df.join(incoming_df, self.id_column, "left").withColumns(
            {
                "end_date": when(should_close, effective_date).otherwise(
                    col("end_date")
                ),
                "is_current": when(should_close, 0).otherwise(col("is_current")),
            }
        )
        existing_df = target_df.select(
            col(self.id_column).alias("_id"), tracked_values.alias("_values")
        )
        # With ``==`` the values would become a join key, and Spark would shuffle by them as well.
        same_values = array_contains(array("_values"), tracked_values)
        join_condition = (col(self.id_column) == col("_id")) & same_values
        new_df = (
            filter_accepted(extract_df)
            .join(existing_df, join_condition, "anti")
            .select(*self._version(effective_date, lit(None).cast("date")))
        )
        inserted_df = assign_surrogate_keys(new_df, dim_df, self.key, [self.id_column])
        return union_by_name(
            [history_df, updated_df.select(*dim_df.columns), inserted_df]
        )

    def replay(self, extracts_df: DataFrame) -> DataFrame:
        """Rebuild the version history from all extracts, without surrogate keys."""
        if self.match_closed:
            return self._replay_matching_closed(extracts_df)
        window = history_window(self.id_column)
        state = when(
            col("present"), comparable_struct(extracts_df.schema, self.tracked)
        )
        changes_df = (
            with_tombstones(self._narrow(extracts_df), self.id_column)
            .filter("NOT (present AND _rejected)")
            .withColumn("_state", state)
            .withColumn("_before", lag("_state").over(window))
            .filter("_state IS DISTINCT FROM _before")
            .withColumn("_until", lead(EXTRACT_DATE).over(window))
        )
        versions_df = changes_df.filter("present")
        return versions_df.select(*self._version(col(EXTRACT_DATE), col("_until")))

    def with_keys(self, replayed_df: DataFrame) -> DataFrame:
        """Assign replayed versions the same surrogate keys that incremental merges would."""
        return number_rows(replayed_df, self.key, ["start_date", self.id_column])

    @property
    def identity(self) -> list[str]:
        """The join keys that match a replayed row to a stored one."""
        return ["start_date", self.id_column]

    def _replay_matching_closed(self, extracts_df: DataFrame) -> DataFrame:
        """Build one version per distinct set of values, closed by the last mismatching load."""
        extract_date = col(EXTRACT_DATE)
        rejected_dates = collect_list(when(col("_rejected"), extract_date))
        versions_df = (
            self._narrow(extracts_df)
            .withColumn(
                "_skipped", rejected_dates.over(Window.partitionBy(self.id_column))
            )
            .filter("NOT _rejected")
            .groupBy(
                self.id_column, comparable_struct(extracts_df.schema, self.tracked)
            )
            .agg(
                F.min(struct(extract_date, *self.tracked)).alias("_first"),
                concat(collect_list(extract_date), first("_skipped")).alias(
                    "_undisputed"
                ),
            )
            .select(self.id_column, "_first.*", "_undisputed")
        )
        last_mismatch = array_max(
            array_except(all_extract_dates(extracts_df), "_undisputed")
        )
        end_date = when(col("_disputed") > extract_date, col("_disputed"))
        return versions_df.withColumn("_disputed", last_mismatch).select(
            *self._version(extract_date, end_date)
        )

    def _narrow(self, extracts_df: DataFrame) -> DataFrame:
        rejected_flag = is_rejected().alias("_rejected")
        return extracts_df.select(
            self.id_column, EXTRACT_DATE, *self.tracked, rejected_flag
        )

    def _version(self, start_date: Column, end_date: Column) -> list[Column | str]:
        return [
            self.id_column,
            *self.tracked,
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            end_date.isNull().cast("int").alias("is_current"),
        ]


def reuse_surrogate_keys(
    policy: ScdType1 | ScdType2, replayed_df: DataFrame, dim_df: DataFrame
) -> DataFrame:
    """Give replayed rows their surrogate keys from ``dim_df``; unmatched rows get the next keys."""
    keys_df = dim_df.select(policy.key, *policy.identity)
    new_df = replayed_df.join(keys_df, policy.identity, "anti")
    inserted_df = assign_surrogate_keys(new_df, dim_df, policy.key, policy.identity)
    return replayed_df.join(keys_df, policy.identity).unionByName(inserted_df)


def get_current_versions(versions_df: DataFrame) -> DataFrame:
    """Return the current rows of a Type 2 dimension."""
    return versions_df.filter("is_current = 1")


def _copartition_by_id(
    dim_df: DataFrame,
    extract_df: DataFrame,
    id_column: str,
    cache_stack: ExitStack | None,
) -> tuple[DataFrame, DataFrame]:
    if cache_stack is not None and not fits_broadcast(dim_df):
        dim_df, extract_df = (df.repartition(id_column) for df in (dim_df, extract_df))
        for df in (dim_df, extract_df):
            cache_stack.callback(df.persist().unpersist)
    return dim_df, extract_df
