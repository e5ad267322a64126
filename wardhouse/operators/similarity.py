"""Find all strings within edit distance 1 of each other, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardhouse.operators.frames import union_by_name
from wardhouse.operators.lookups import lookup


def find_similar_text_pairs(texts_df: DataFrame) -> DataFrame:
    """Return pairs of rows ``a`` and ``b`` in the same block whose texts have edit distance 1.

    Input rows must be distinct on ``block`` and ``text``.

    Two texts are one edit apart if and only if deleting a character from one gives the other, or
    deleting the same position from both makes them equal. Candidates come from a self-join on these
    deletion variants, so the cost scales with the number of true pairs, regardless of block size.
    Variants are shuffled as hashes; a final Levenshtein check removes false positives.
    """
    records_df = texts_df.selectExpr("struct(*) AS row", "text_id")
    deletion_expr = "if(cut = 0, text, left(text, cut - 1) || substr(text, cut + 1))"
    variants_df = texts_df.selectExpr(
        "*", "explode(sequence(0, length(text))) AS cut"
    ).selectExpr("text_id", "cut", f"xxhash64(block, {deletion_expr}) AS variant")
    join_condition = """
        one.variant = two.variant AND one.text_id < two.text_id
        AND (one.cut = two.cut OR one.cut = 0 OR two.cut = 0)
    """
    candidates_df = (
        variants_df.alias("one")
        .join(variants_df.alias("two").hint("merge"), expr(join_condition))
        .selectExpr("one.text_id AS a_id", "two.text_id AS b_id")
        .distinct()
    )
    for side in ("a", "b"):
        candidates_df = candidates_df.join(
            records_df.toDF(side, f"{side}_id"), f"{side}_id"
        )
    matches_df = candidates_df.filter(
        "a.block = b.block AND levenshtein(a.text, b.text, 1) = 1"
    )
    return matches_df.select("a", "b")


def find_pairs_within_one_edit(
    df: DataFrame, id_column: str, blocking_key: str, text: str, tile_rows: int = 500
) -> DataFrame:
    """Return each unique pair of rows in the same block whose texts are within edit distance 1.

    ``low`` and ``high`` are the two rows as structs, ordered by their unique id; ``distance`` is 0
    or 1. Texts are deduplicated before matching. Each text's rows are then split into tiles of
    about ``tile_rows`` rows, so that the pairs of a frequent text are spread across many tasks.
    """
    records_df = df.selectExpr(
        f"{blocking_key} AS block", f"{text} AS text", "struct(*) AS row"
    )
    texts_df = records_df.groupBy("block", "text").agg(
        expr(f"min(row.{id_column}) AS text_id"), expr("count(*) AS copies")
    )
    texts_df = texts_df.withColumn("tiles", expr(f"(copies - 1) div {tile_rows} + 1"))
    text_pairs_df = union_by_name(
        [
            texts_df.filter("copies > 1").selectExpr(
                "struct(*) AS a", "struct(*) AS b"
            ),
            find_similar_text_pairs(texts_df),
        ]
    )
    tile_pairs_df = text_pairs_df.selectExpr(
        "a.text_id AS a_id", "explode(sequence(1, a.tiles)) AS a_tile", "b"
    ).selectExpr(
        "a_id", "a_tile", "b.text_id AS b_id", "explode(sequence(1, b.tiles)) AS b_tile"
    )
    tiled_df = lookup(records_df, texts_df, ["block", "text"], "inner").selectExpr(
        "text_id", f"pmod(xxhash64(row.{id_column}), tiles) + 1 AS tile", "row"
    )
    left_df = tile_pairs_df.join(
        tiled_df.toDF("a_id", "a_tile", "a"), ["a_id", "a_tile"]
    )
    pairs_df = left_df.join(
        tiled_df.toDF("b_id", "b_tile", "b").hint("merge"), ["b_id", "b_tile"]
    )
    is_ordered = f"a.{id_column} < b.{id_column}"
    return pairs_df.filter(f"a_id != b_id OR {is_ordered}").selectExpr(
        f"if({is_ordered}, a, b) AS low",
        f"if({is_ordered}, b, a) AS high",
        "int(a_id != b_id) AS distance",
    )
