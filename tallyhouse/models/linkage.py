"""Supervised record linkage: learn which match rules identify contributions from the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, try_divide

from tallyhouse.functions.text import (
    clean_name,
    upper_trim,
    has_text,
    null_if_empty,
    sorted_name,
)
from tallyhouse.models.learning import is_holdout_id, subset
from tallyhouse.networks.identities import (
    MATCH_KEY,
    TYPO_RULE,
    build_exact_match_keys,
    cluster_by_shared_keys,
    spellings,
    street_and_zip,
    build_typo_keys,
)
from tallyhouse.operators.components import with_component
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.schemas import INDIVIDUAL_SECTIONS
from tallyhouse.scratch import checkpoint
from tallyhouse.views import in_sections

_MATCH_FIELDS = ["name", "street", "zip", "city", "employer"]

# Field combinations that may identify a person. The labelled data determines which are used.
CANDIDATE_RULES = {
    "name_and_street": ("name", "street"),
    "name_and_zip": ("name", "zip"),
    "name_and_city": ("name", "city"),
    "name_and_employer": ("name", "employer"),
    "address_and_employer": ("street", "zip", "employer"),
    "address": ("street", "zip"),
}
# Prior precision for each rule, and the weight of that prior as a pseudo-count of labelled pairs.
_DEFAULT_RULES = ("name_and_street", "name_and_zip", TYPO_RULE)
_USUAL_PRECISION, _OTHER_PRECISION = 0.999, 0.96
_PRIOR_PAIRS = 50


def _keys(records: DataFrame, rules: list[str]) -> DataFrame:
    keys = union_all(
        [build_exact_match_keys(records, CANDIDATE_RULES), build_typo_keys(records)]
    )
    return keys.filter(col("rule").isin(rules))


def compute_rule_precisions(labelled: DataFrame) -> DataFrame:
    """Return the number of labelled row ``pairs`` that each ``rule`` matches and the ``precision`` of those matches.

    Pair counts are derived from group sizes, so the pairs are never materialised.
    """
    records = (
        labelled.groupBy(*_MATCH_FIELDS, "label")
        .count()
        .withColumn("node", struct("label", "count"))
    )
    keys = _keys(records, [*CANDIDATE_RULES, TYPO_RULE])
    label_counts = keys.groupBy("rule", *MATCH_KEY, "node.label").agg(
        F.sum("node.count").cast("double").alias("size")
    )
    key_counts = label_counts.groupBy("rule", *MATCH_KEY).agg(
        expr("sum(size) AS size"), expr("sum(size * (size - 1) / 2) AS same")
    )
    rules = key_counts.groupBy("rule").agg(
        expr("sum(size * (size - 1) / 2) AS pairs"), expr("sum(same) AS same")
    )
    return rules.select("rule", "pairs", try_divide("same", "pairs").alias("precision"))


def select_trusted_rules(labelled: DataFrame, min_precision: float) -> list[str]:
    """Return the rules whose precision, smoothed towards the prior, is at least ``min_precision``."""
    rules = [*CANDIDATE_RULES, TYPO_RULE]
    pair_counts = dict.fromkeys(rules, _PRIOR_PAIRS)
    true_positives = {
        rule: _PRIOR_PAIRS
        * (_USUAL_PRECISION if rule in _DEFAULT_RULES else _OTHER_PRECISION)
        for rule in rules
    }
    for row in compute_rule_precisions(labelled).filter("pairs > 0").collect():
        pair_counts[row.rule] += row.pairs
        true_positives[row.rule] += row.pairs * row.precision
    return [
        rule
        for rule in rules
        if true_positives[rule] >= min_precision * pair_counts[rule]
    ]


def link_donor_records(contrib: DataFrame, min_precision: float = 0.98) -> DataFrame:
    """Assign each individual contribution a ``donor_id``, the minimum ``row_id`` among that person's rows.

    Rows are linked transitively using every rule whose smoothed training precision is at least ``min_precision``.
    """
    rows = checkpoint(
        contrib.filter(
            in_sections(INDIVIDUAL_SECTIONS) & has_text("contributor")
        ).select(
            "row_id",
            subset("donor_label", is_holdout_id("donor_label")).alias("subset"),
            col("donor_label").alias("label"),
            coalesce(
                null_if_empty(sorted_name("contributor")), upper_trim("contributor")
            ).alias("name"),
            *street_and_zip(),
            clean_name("city").alias("city"),
            clean_name("ename").alias("employer"),
        )
    )
    records = spellings(rows, _MATCH_FIELDS)
    components = cluster_by_shared_keys(
        _keys(
            records,
            select_trusted_rules(rows.filter("subset = 'train'"), min_precision),
        )
    )
    linked = lookup_join(
        rows, with_component(records, "node", components), _MATCH_FIELDS
    )
    return linked.select("row_id", "subset", col("component").alias("donor_id"))
