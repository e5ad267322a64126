"""Joins from a potentially skewed table to a lookup table, such as a dimension.

The join strategy depends on each side's size relative to Spark's broadcast threshold:

- Small lookup table: Spark broadcasts it, so the input isn't shuffled.
- Small input, such as a nightly load: its keys filter the lookup table, which then isn't shuffled.
- Both large: hot keys are detected and salted to spread them across tasks. Detection takes a pass
  over the key columns, which runs eagerly when the join is declared.

The last two strategies scan the input's keys an extra time. In a chain of joins, pass the input
from before the chain as ``like``; any cheaper DataFrame with all the same keys works. Passing a
``KeyProfile`` of that DataFrame lets all the joins share one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardhouse.functions.conditions import all_of
from wardhouse.operators.skew import (
    KeyProfile,
    Keys,
    fits_broadcast,
    key_names,
    salt_hot_keys,
)

SkewHint = DataFrame | KeyProfile | None

_SALT, _OTHER_SALT = "_salt", "_other_salt"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    found: str | None = None,
    like: SkewHint = None,
) -> DataFrame:
    """Join ``df`` to a lookup table, handling skew; null keys never match.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The column named by ``found`` is true
    for matched rows and null otherwise.
    """
    if found:
        lookup_df = lookup_df.withColumn(found, lit(True))
    df, lookup_df, join_keys = _salt_if_skewed(df, lookup_df, on, like)
    return df.join(lookup_df, join_keys, how).drop(_SALT)


def flag_match(
    df: DataFrame, other_df: DataFrame, on: Keys, found: str, like: SkewHint = None
) -> DataFrame:
    """Add a flag named by ``found``: true if the join key exists in ``other_df``, else null."""
    return lookup(df, _distinct_keys(other_df, on), on, found=found, like=like)


def semi_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return lookup(df, _distinct_keys(other_df, on), on, "semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key contains a null or doesn't exist in ``other_df``."""
    return lookup(df, _distinct_keys(other_df, on), on, "anti")


def lookup_as_of(
    df: DataFrame, periods_df: DataFrame, on: Keys, as_of: Column, how: str = "left"
) -> DataFrame:
    """Join each row to its key's validity period that contains ``as_of`` (point-in-time join).

    A period runs from ``valid_from`` (inclusive) to ``valid_until`` (exclusive); a null bound is
    open-ended. A key's periods must not overlap. They are scanned linearly, so this suits keys
    with a short history, such as one period per load.
    """
    df, periods_df, join_keys = _salt_if_skewed(df, periods_df, on, None)
    aliases = {name: f"_period_{name}" for name in join_keys}
    start = col("valid_from")
    end = col("valid_until")
    in_period = (start.isNull() | (start <= as_of)) & (end.isNull() | (as_of < end))
    keys_match = all_of(col(name) == col(alias) for name, alias in aliases.items())
    joined_df = df.join(
        periods_df.withColumnsRenamed(aliases),
        keys_match & as_of.isNotNull() & in_period,
        how,
    )
    return joined_df.drop("valid_from", "valid_until", _SALT, *aliases.values())


def skew_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner join two DataFrames, handling key skew on either side."""
    keys = key_names(on)
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, keys)
    salted_left, salted_right = salt_hot_keys(
        left, right, keys, _SALT, KeyProfile(left, keys)
    )
    profile = KeyProfile(right, keys)
    right, left = salt_hot_keys(salted_right, salted_left, keys, _OTHER_SALT, profile)
    return left.join(right, _salted_join_keys(left, keys)).drop(_SALT, _OTHER_SALT)


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.select(*key_names(on)).distinct()


def _salt_if_skewed(
    df: DataFrame, lookup_df: DataFrame, on: Keys, like: SkewHint
) -> tuple[DataFrame, DataFrame, list[str]]:
    keys = key_names(on)
    like = df if like is None else like
    if fits_broadcast(lookup_df):
        return df, lookup_df, keys
    profile = like if isinstance(like, KeyProfile) else KeyProfile(like, keys)
    input_keys_df = _distinct_keys(profile.rows, keys)
    if fits_broadcast(input_keys_df):
        return df, lookup_df.join(input_keys_df, keys, "semi"), keys
    df, lookup_df = salt_hot_keys(df, lookup_df, keys, _SALT, profile)
    return df, lookup_df, _salted_join_keys(df, keys)


def _salted_join_keys(df: DataFrame, keys: list[str]) -> list[str]:
    return keys + [name for name in (_SALT, _OTHER_SALT) if name in df.columns]
