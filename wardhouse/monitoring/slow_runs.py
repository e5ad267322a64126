"""Detect successful step runs that took far longer than the step's rolling median duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardhouse.monitoring.run_history import STATUS_CODES, decode_steps

_SECONDS_PER_DAY = 24 * 60 * 60
_RUN_COLUMNS = ("job_id", "step_name", "run_at", "duration_seconds")


def find_slow_runs(
    steps_df: DataFrame, baseline_days: int = 28, min_runs: int = 5, factor: float = 3
) -> DataFrame:
    """Return successful runs that took over ``factor`` times their step's baseline duration.

    ``usual_seconds`` is the exact median duration of the step's ``baseline_runs``, those that
    started in the preceding ``baseline_days``; at least ``min_runs`` are required. Input rows are
    deduplicated. Each step's history is partitioned into periods of ``baseline_days``, which can
    be processed in parallel.
    """
    window_secs = baseline_days * _SECONDS_PER_DAY
    start_second = expr("timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01', run_at)")
    runs_df = (
        decode_steps(
            steps_df.filter(col("run_status") == STATUS_CODES["succeeded"]).distinct()
        )
        .dropna(subset=["run_at", "duration_seconds"])
        .select(*_RUN_COLUMNS, start_second.alias("second"))
        .withColumn(
            "period",
            expr(
                f"explode(array(second div {window_secs}, second div {window_secs} + 1))"
            ),
        )
        .repartition("job_id", "step_name", "period")
        .sortWithinPartitions("job_id", "step_name", "period", "second")
    )

    # Maintain one sorted sliding window, since Spark would re-sort the whole window for every run.
    # This function doesn't depend on wardhouse, so executors don't have to import the package.
    def add_baselines(batches):
        from bisect import bisect_left, insort
        from collections import deque

        import pyarrow as pa

        current_key = None
        for batch in batches:
            sizes, medians = [], []
            columns = ("job_id", "step_name", "period", "second", "duration_seconds")
            for *key, start, duration in zip(
                *(batch[name].to_pylist() for name in columns)
            ):
                if key != current_key:
                    current_key = key
                    pending_runs = deque()
                    baseline_runs = deque()
                    window = []
                while pending_runs and pending_runs[0][0] < start:
                    baseline_runs.append(pending_runs.popleft())
                    insort(window, baseline_runs[-1][1])
                while baseline_runs and baseline_runs[0][0] < start - window_secs:
                    del window[bisect_left(window, baseline_runs.popleft()[1])]
                pending_runs.append((start, duration))
                sizes.append(size := len(window))
                medians.append(
                    (window[size // 2] + window[~(size // 2)]) / 2 if size else None
                )
            batch_with_counts = batch.append_column(
                "baseline_runs", pa.array(sizes, pa.int64())
            )
            yield batch_with_counts.append_column(
                "usual_seconds", pa.array(medians, pa.float64())
            )

    schema = f"{runs_df.schema.toDDL()}, baseline_runs bigint, usual_seconds double"
    is_slow = col("duration_seconds") > factor * col("usual_seconds")
    return (
        runs_df.mapInArrow(add_baselines, schema)
        .filter(
            expr(f"period = second div {window_secs} AND baseline_runs >= {min_runs}")
            & is_slow
        )
        .select(*_RUN_COLUMNS, "baseline_runs", "usual_seconds")
    )
