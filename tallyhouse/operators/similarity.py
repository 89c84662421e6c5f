"""Exact set-similarity joins that avoid an all-pairs comparison.

Both joins use prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). With items sorted
globally by ascending frequency, two sets that share ``k`` items must share one that is not among the last ``k - 1`` of
either. Those suffix items are the most frequent ones, and are never used to generate candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.ordered import group_sum, row_number, scan_groups
from tallyhouse.operators.relational import broadcast_if_small, lookup_join, union_all
from tallyhouse.scratch import checkpoint, materialize_and_count
from tallyhouse.session import shuffle_partitions

# Session config: the number of sets above which a signature is treated as skewed and its join is split across tasks.
TILE_SETS = "spark.tallyhouse.tileSets"
_DEFAULT_TILE_SETS = "1000"

# Multi-item signatures are far more selective than single-item ones, but their count grows steeply with the slack
# (the number of items in a set that may go unmatched).
_WIDE_SIGNATURE_WIDTH = 3
_MAX_SLACK_FOR_WIDE = 12
# The 64-bit words of a set's bitmap, in which each item flips one bit.
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2")


def _ceil_multiply(ratio: Fraction, size: Column) -> Column:
    """Compute ``ceil(ratio * size)`` in integer arithmetic, so rounding never drops a pair exactly at a threshold."""
    return call_function(
        "div",
        size.cast("bigint") * ratio.numerator + (ratio.denominator - 1),
        lit(ratio.denominator),
    )


def _meets_jaccard_threshold(threshold: Fraction, overlap: Column) -> Column:
    """Check whether sets of ``size_a`` and ``size_b`` sharing ``overlap`` items reach the Jaccard ``threshold``."""
    return overlap >= _ceil_multiply(
        threshold / (1 + threshold), col("size_a") + col("size_b")
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "signature" else f"{name}_{suffix}" for name in df.columns)
    )


def _join_on_signature(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join ``set`` and ``size`` rows on ``signature``, keeping pairs whose sizes can meet the threshold.

    Columns are suffixed ``_a`` and ``_b``. Skewed signatures are salted into tiles, each holding a bounded number of the
    smaller sets. If a ``popularity`` column is present, only signatures frequent enough to be skewed are counted.
    """
    spark = smaller.sparkSession
    sets_per_tile = int(spark.conf.get(TILE_SETS, _DEFAULT_TILE_SETS))
    frequent = (
        smaller.filter(col("popularity") > sets_per_tile)
        if "popularity" in smaller.columns
        else smaller
    )
    tile_counts = frequent.groupBy("signature").agg(
        ceil(count("*") / sets_per_tile).alias("tiles")
    )
    skewed_keys, skewed_count = materialize_and_count(
        checkpoint, tile_counts.filter("tiles > 1")
    )

    left, right, join_keys = (
        _suffix_columns(smaller, "a"),
        _suffix_columns(larger, "b"),
        ["signature"],
    )
    if skewed_count:
        num_tiles, join_keys = coalesce("tiles", lit(1)), ["signature", "tile"]

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = lookup_join(
                df, broadcast_if_small(skewed_keys, skewed_count), ["signature"], "left"
            )
            return (
                joined.withColumn("tile", salt)
                .drop("tiles")
                .repartition(shuffle_partitions(spark), *join_keys)
            )

        left = add_salt(left, pmod(xxhash64("set_a"), num_tiles))
        right = add_salt(right, explode(sequence(lit(0), num_tiles - 1)))
    is_ordered = expr("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
    return left.join(right, join_keys).filter(
        is_ordered & (col("size_a") >= _ceil_multiply(threshold, col("size_b")))
    )


def find_overlapping_sets(
    members: DataFrame, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Find all pairs of sets with at least ``min_shared`` common items and a Jaccard index of at least ``min_jaccard``.

    ``members`` has distinct ``set`` and ``item`` rows, and is read more than once. Sets are never collected into a single
    row, so they can be of any size. Returns ``set_a``, ``size_a``, ``set_b``, ``size_b`` and ``shared``; ``set_a`` is the
    smaller set, or the one that sorts first if the sizes are equal.

    Supplying a ``popularity`` column (the exact number of sets containing each item) avoids a join.
    """
    threshold = Fraction(str(min_jaccard))
    if "popularity" not in members.columns:
        members = lookup_join(
            members,
            members.groupBy("item").agg(count("*").alias("popularity")),
            ["item"],
        )
    with_counts = checkpoint(members)
    ranked = scan_groups(
        with_counts,
        ["set"],
        ["popularity", "item"],
        position=row_number(),
        size=group_sum(lit(1)),
    )

    def suffix_length(size_col: str) -> Column:
        return greatest(lit(min_shared), _ceil_multiply(threshold, col(size_col))) - 1

    in_prefix = col("position") <= col("size") - suffix_length("size")
    eligible = ranked.filter((col("popularity") > 1) & (col("size") >= min_shared))
    items = checkpoint(
        eligible.select(
            "set", "size", "item", "popularity", in_prefix.alias("in_prefix")
        )
    )

    pair_cols = ["set_a", "size_a", "set_b", "size_b"]
    prefixes = items.filter("in_prefix").select(
        "set", "size", "popularity", col("item").alias("signature")
    )
    prefix_matches = (
        _join_on_signature(prefixes, prefixes, threshold)
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
    )
    # Any remaining overlap must be in the suffix of the set whose prefix ends first.
    candidates = prefix_matches.filter(
        _meets_jaccard_threshold(threshold, col("shared") + suffix_length("size_b"))
    )

    directed_pairs = candidates.selectExpr(
        *pair_cols, "stack(2, set_a, set_b, set_b, set_a) AS (set, other)"
    )
    suffixes = lookup_join(
        directed_pairs, items.filter("NOT in_prefix").select("set", "item"), ["set"]
    )
    others = items.select(col("set").alias("other"), "item", "in_prefix")
    # An item in both suffixes matches in both directions, so count it only from set_a.
    suffix_matches = (
        lookup_join(suffixes, others, ["other", "item"])
        .filter("in_prefix OR set = set_a")
        .selectExpr(*pair_cols, "1L AS shared")
    )
    overlaps = (
        union_all([candidates, suffix_matches])
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
    )
    return overlaps.filter(
        (col("shared") >= min_shared)
        & _meets_jaccard_threshold(threshold, col("shared"))
    )


def find_similar_rows(df: DataFrame, min_jaccard: float) -> DataFrame:
    """Find all pairs of rows whose arrays have a Jaccard index of at least ``min_jaccard``, which must be positive.

    ``df`` has a unique ``name`` and an array of distinct ``items``. Returns ``name_a``, ``name_b`` and ``similarity``,
    with ``name_a < name_b``. The join key combines the first three shared items, which keeps the join selective even
    for low-cardinality items such as name trigrams.

    False positives still grow quadratically with the row count, so nearly all are pruned in the join, before any shuffle:
    the Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference (Sandes et al., "Bitmap Filter").
    """
    threshold = Fraction(str(min_jaccard))
    members = df.select("name", explode("items").alias("item"))
    with_counts = lookup_join(
        members, members.groupBy("item").agg(count("*").alias("popularity")), ["item"]
    )
    items_by_frequency = sort_array(collect_list(struct("popularity", "item")))["item"]
    aggregated = with_counts.groupBy("name").agg(
        items_by_frequency.alias("items"), *_bitmap_aggregates("item")
    )
    # Checkpoint to keep the generated IDs stable.
    sets = checkpoint(
        aggregated.withColumns(
            {"set": monotonically_increasing_id(), "size": F.size("items")}
        )
    )

    size = col("size")
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    min_match_size = _ceil_multiply(threshold, size)

    def signature_width(smaller_size: Column) -> Column:
        slack = smaller_size - _ceil_multiply(threshold, smaller_size)
        use_wide = (slack <= _MAX_SLACK_FOR_WIDE) & (
            _ceil_multiply(min_overlap_ratio, smaller_size) >= _WIDE_SIGNATURE_WIDTH
        )
        return when(use_wide, _WIDE_SIGNATURE_WIDTH).otherwise(1)

    match_widths = explode(
        array_distinct(transform(sequence(min_match_size, size), signature_width))
    )
    smaller = _generate_signatures(
        sets, signature_width(size), size - _ceil_multiply(min_overlap_ratio, size)
    )
    larger = _generate_signatures(sets, match_widths, size - min_match_size)
    positional_bound = expr("least(size_a - skipped_a, size_b - skipped_b)")
    candidates = _join_on_signature(smaller, larger, threshold).filter(
        _meets_jaccard_threshold(threshold, positional_bound)
    )
    hamming_distance = sum(
        expr(f"bit_count({word}_a ^ {word}_b)") for word in _BITMAP_COLUMNS
    )
    bitmap_bound = shiftright(col("size_a") + col("size_b") - hamming_distance, 1)
    pairs = (
        candidates.filter(_meets_jaccard_threshold(threshold, bitmap_bound))
        .select("set_a", "set_b")
        .distinct()
    )

    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, _suffix_columns(sets.drop(*_BITMAP_COLUMNS), side), [f"set_{side}"]
        )
    overlap = F.size(array_intersect("items_a", "items_b"))
    return pairs.filter(_meets_jaccard_threshold(threshold, overlap)).select(
        least("name_a", "name_b").alias("name_a"),
        greatest("name_a", "name_b").alias("name_b"),
        (overlap / (col("size_a") + col("size_b") - overlap)).alias("similarity"),
    )


def _bitmap_aggregates(item_col: str) -> list[Column]:
    """Build one aggregate expression per word of the bitmap of a group's distinct items."""
    bit_index = f"int(pmod(xxhash64({item_col}), {64 * len(_BITMAP_COLUMNS)}))"
    return [
        expr(
            f"bit_xor(if({bit_index} DIV 64 = {index}, shiftleft(1L, {bit_index} % 64), 0L))"
        ).alias(word)
        for index, word in enumerate(_BITMAP_COLUMNS)
    ]


def _generate_signatures(sets: DataFrame, width: Column, slack: Column) -> DataFrame:
    """Generate a ``signature`` for each in-order combination of ``width`` items with at most ``slack`` ``skipped``."""
    combos = sets.withColumn("width", width).withColumns(
        {"slack": slack.cast("int"), "skipped": lit(0), "signature": lit(0)}
    )
    for index in range(_WIDE_SIGNATURE_WIDTH):
        needs_item = col("width") > index
        skips = sequence(
            "skipped", when(needs_item, col("slack")).otherwise(col("skipped"))
        )
        item = when(needs_item, get("items", col("skipped") + index))
        combos = combos.withColumn("skipped", explode(skips)).withColumn(
            "signature", xxhash64("signature", item)
        )
    return combos.select("set", "size", "skipped", "signature", *_BITMAP_COLUMNS)
