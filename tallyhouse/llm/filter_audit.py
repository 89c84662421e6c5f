"""Measure the overlap between a pipeline's filters and what each one removes under every filter ordering.

The corpus is scanned once. Each document gets a bitmask with one bit per failed filter, and documents are counted per
(part, mask) pair, called a *cell*. All metrics are derived from this small aggregate. A recursive CTE extends each
filter prefix with every unused filter, tracks the bits applied so far, and joins the part's cells to compute the
metrics for that step.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.operators.relational import lookup_join
from tallyhouse.scratch import stage

# Sentinel for exact deduplication, the only cross-document filter: it rejects a text shared with a smaller ``doc_id``.
REPEATED_TEXT = "repeated text"

# Maps each single-letter filter name to a predicate that is true when a text fails the filter.
Filters = Mapping[str, Callable[[Column], Column] | str]

METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _conditional_sum_sql(count_field: str, condition: str) -> str:
    # The recursive term of a CTE cannot use GROUP BY, so sum each part's cells as an array.
    return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.{count_field}, 0L))"


_REMOVED_AT_STEP = "cell.mask & (applied | bit) = bit"
# The recursion terminates once every filter has been applied. LIMIT ALL disables Spark's recursion row limit.
_PREFIX_METRICS_SQL = f"""
    WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(METRICS)}) AS (
        SELECT part, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{parts}}
        UNION ALL
        SELECT part, prefix || letter, applied | bit,
               {_conditional_sum_sql("documents", "cell.mask & (applied | bit) = 0")},
               {_conditional_sum_sql("documents", _REMOVED_AT_STEP)},
               {_conditional_sum_sql("documents", "cell.mask & bit != 0 AND cell.mask & applied != 0")},
               {_conditional_sum_sql("documents", "cell.mask = bit")},
               {_conditional_sum_sql("good", _REMOVED_AT_STEP)},
               {_conditional_sum_sql("toxic", _REMOVED_AT_STEP)}
        FROM prefixes JOIN {{parts}} USING (part)
        LATERAL VIEW explode(bits) AS letter, bit
        WHERE applied & bit = 0
    )
    SELECT * EXCEPT (applied) FROM prefixes WHERE prefix != '' LIMIT ALL
"""


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]++"), 0)


def fewer_words_than(min_words: int) -> Callable[[Column], Column]:
    """Build a filter that rejects texts with fewer than ``min_words`` words, split on ASCII whitespace."""
    return lambda text: size(_words(text)) < min_words


def distinct_words_below(percent: int) -> Callable[[Column], Column]:
    """Build a filter that rejects texts whose percentage of distinct words (case-sensitive) is below ``percent``."""
    return lambda text: _multiply_as_long(
        100, size(array_distinct(_words(text)))
    ) < _multiply_as_long(percent, size(_words(text)))


def capitals_above(percent: int) -> Callable[[Column], Column]:
    """Build a filter that rejects texts whose percentage of code points in A-Z is above ``percent``."""
    return lambda text: _multiply_as_long(
        100, regexp_count(text, lit("[A-Z]"))
    ) > _multiply_as_long(percent, length(text))


def contains_any_of(characters: str) -> Callable[[Column], Column]:
    """Build a filter that rejects texts containing any of ``characters``."""
    return lambda text: functools.reduce(operator.or_, map(text.contains, characters))


def _multiply_as_long(factor: int, count: Column) -> Column:
    return count.cast("long") * factor


def _assign_filter_bits(filters: Filters) -> dict[str, int]:
    if not filters or any(len(letter) != 1 for letter in filters):
        raise ValueError("There must be filters, each named by one letter.")
    return {letter: 1 << index for index, letter in enumerate(filters)}


def count_by_mask(
    docs: DataFrame, labels: DataFrame, filters: Filters, part: Column
) -> DataFrame:
    """Count ``documents`` per ``part`` and ``mask``, along with how many are labelled ``good`` and ``toxic``."""
    bits = _assign_filter_bits(filters)
    text = text_or_empty()
    row_filters = {
        letter: predicate
        for letter, predicate in filters.items()
        if predicate is not REPEATED_TEXT
    }
    flags = (
        zeroifnull(predicate(text).cast("int")) * bits[letter]
        for letter, predicate in row_filters.items()
    )
    part = coalesce(part.cast("string"), lit(""))
    digest = unhex(sha2(text, 256))
    doc_masks = stage(
        docs.select(
            "doc_id",
            part.alias("part"),
            digest.alias("digest"),
            sum(flags, lit(0)).alias("mask"),
        )
    )

    # Include doc_id in the join key so that heavily duplicated texts do not skew the join.
    first_ids = doc_masks.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_first")
    )
    doc_labels = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            bool_or(col("quality") == 1).alias("good"),
            bool_or(col("toxic") == 1).alias("toxic"),
        )
    )
    row_counts = doc_masks.groupBy(*doc_masks.columns).count()
    labelled = lookup_join(
        lookup_join(row_counts, first_ids, ["doc_id", "digest"], "left"),
        doc_labels,
        ["doc_id"],
        "left",
    )
    is_duplicate = isnull("is_first") & isnotnull("doc_id")
    full_mask = col("mask") + is_duplicate.cast("int") * sum(
        bits[letter] for letter in filters.keys() - row_filters.keys()
    )
    return labelled.groupBy("part", full_mask.alias("mask")).agg(
        F.sum("count").alias("documents"),
        *(
            F.sum(when(col(label), col("count")).otherwise(0)).alias(label)
            for label in ("good", "toxic")
        ),
    )


def compute_prefix_metrics(mask_counts: DataFrame, filters: Filters) -> DataFrame:
    """Compute the last step's ``METRICS`` for each ``part`` and filter ``prefix`` from :func:`count_by_mask` output."""
    bits = create_map(
        *(lit(value) for pair in _assign_filter_bits(filters).items() for value in pair)
    )
    cells = collect_list(struct("mask", "documents", "good", "toxic"))
    parts = stage(mask_counts.groupBy("part").agg(cells.alias("cells"))).withColumn(
        "bits", bits
    )
    return stage(mask_counts.sparkSession.sql(_PREFIX_METRICS_SQL, parts=parts))


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Filters, part: Column
) -> DataFrame:
    """Return document counts for each non-empty ``part``, ``filter_order`` and 1-based ``step``.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops. ``good_lost`` and
    ``toxic_lost`` count removed documents whose ``labels`` have ``quality`` or ``toxic`` equal to 1, respectively.
    ``redundant`` counts documents that fail the step's filter but were already removed, and ``unique_fails`` those
    that fail only this filter. ``shapley`` sums the filter's removals over all orderings; divide it by the number of
    orderings to get the filter's Shapley value.

    A null text or part is treated as an empty string, and texts are never truncated. A null filter result is a pass.
    Identical rows are each counted but are not flagged as duplicates of one another, since neither has a smaller id.
    Rows with a null id are excluded from deduplication and have no label. A document with multiple labels is good or
    toxic if any label says so. Other columns are ignored, and empty input returns no rows.
    """
    prefix_metrics = compute_prefix_metrics(
        count_by_mask(docs, labels, filters, part), filters
    )
    orderings = prefix_metrics.filter(length("prefix") == len(filters)).select(
        "part",
        col("prefix").alias("filter_order"),
        explode(sequence(lit(1), length("prefix"))).alias("step"),
    )
    step_metrics = orderings.withColumn("prefix", left("filter_order", "step")).join(
        prefix_metrics, ["part", "prefix"]
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", right("prefix", lit(1))))
    return step_metrics.select(
        "part", "filter_order", "step", *METRICS, shapley.alias("shapley")
    )
