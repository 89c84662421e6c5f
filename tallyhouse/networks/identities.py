"""Entity resolution: identify records that refer to the same person, organisation or firm.

Records that share a match key are linked to the one with the minimum ID rather than pairwise, so the edge count is
linear in the number of records regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.text import (
    clean_name,
    upper_trim,
    null_if_empty,
    phone_digits,
    sorted_name,
    zip_prefix,
)
from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.operators.similarity import find_similar_rows
from tallyhouse.schemas import INDIVIDUAL_SECTIONS
from tallyhouse.scratch import checkpoint
from tallyhouse.views import attributed, in_sections

MATCH_KEY = ("high", "low")
TYPO_RULE = "typo_at_same_address"


def street_and_zip() -> list[Column]:
    """Return the normalised ``street`` and ``zip`` columns, with empty values converted to null."""
    return [
        clean_name("address1").alias("street"),
        null_if_empty(zip_prefix("zipcode")).alias("zip"),
    ]


def _hash_keys(keys: DataFrame) -> DataFrame:
    """Hash ``rule`` and the ``parts`` array to 128 bits, enough to make the risk of collisions negligible."""
    return keys.selectExpr(
        "node",
        "rule",
        "xxhash64(rule, parts) AS high",
        "xxhash64(0, parts, rule) AS low",
    )


def build_exact_match_keys(
    records: DataFrame, rules: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Build exact-match keys as rows of ``node``, ``rule`` and :data:`MATCH_KEY`.

    Each rule lists string columns that must all be non-null and equal for two records to match.
    """
    keys = (
        struct(lit(rule).alias("rule"), array(*fields).alias("parts"))
        for rule, fields in rules.items()
    )
    return _hash_keys(
        records.select("node", inline(array(*keys))).filter(
            "forall(parts, part -> part IS NOT NULL)"
        )
    )


def build_typo_keys(records: DataFrame) -> DataFrame:
    """Build keys that match if and only if ``street`` and ``zip`` are equal and ``name`` is within edit distance 1.

    Each key holds the prefix and suffix around a gap in the name. A gap either replaces a character or sits at a
    character boundary, so names that share a key differ only at the gap. Addresses with one distinct name are skipped.
    """
    address_cols = ["street", "zip"]
    with_address = records.dropna(subset=address_cols)
    shared_addresses = (
        with_address.groupBy(*address_cols)
        .agg(expr("min(name) < max(name) AS names_differ"))
        .filter("names_differ")
    )
    gaps = lookup_join(with_address, shared_addresses, address_cols).selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS gap"
    )
    parts_expr = "array(street, zip, left(name, gap div 2), substr(name, (gap + 1) div 2 + 1)) AS parts"
    return _hash_keys(gaps.selectExpr("node", f"'{TYPO_RULE}' AS rule", parts_expr))


def cluster_by_shared_keys(keys: DataFrame) -> DataFrame:
    """Return the :func:`connected_components` of nodes linked by a shared key, directly or transitively."""
    node_keys = checkpoint(keys.select("node", *MATCH_KEY))
    hubs = (
        node_keys.groupBy(*MATCH_KEY)
        .agg(F.min("node").alias("dst"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return connected_components(
        lookup_join(node_keys, hubs, MATCH_KEY).selectExpr("node AS src", "dst")
    )


def spellings(df: DataFrame, fields: list[str]) -> DataFrame:
    """Deduplicate on ``fields``, keeping the minimum ``row_id`` as ``node`` and the row count as ``rows``."""
    return checkpoint(
        df.groupBy(*fields).agg(F.min("row_id").alias("node"), count("*").alias("rows"))
    )


def resolve_donors(contrib: DataFrame) -> DataFrame:
    """Cluster individual contributions by person, using each cluster's minimum ``row_id`` as the donor ID.

    Rows match on name plus either street or ZIP code, or on both street and ZIP code with names one edit apart.
    """
    individuals = contrib.filter(in_sections(INDIVIDUAL_SECTIONS))
    cleaned = checkpoint(
        individuals.select(
            "row_id", sorted_name("contributor").alias("name"), *street_and_zip()
        )
    )
    # Rows with no address are never linked, even to their exact duplicates.
    singleton_id = when(coalesce("street", "zip").isNull(), col("row_id"))
    rows = cleaned.filter("name <> ''").withColumn("alone", singleton_id)
    fields = ["name", "street", "zip", "alone"]
    records = spellings(rows, fields)
    exact_keys = build_exact_match_keys(
        records, {"same_street": ("name", "street"), "same_zip": ("name", "zip")}
    )
    clustered = with_component(
        records,
        "node",
        cluster_by_shared_keys(union_all([exact_keys, build_typo_keys(records)])),
    )
    sizes = clustered.groupBy("component").agg(F.sum("rows").alias("donor_rows"))
    donors = lookup_join(clustered, sizes, ["component"])
    return lookup_join(rows, donors, fields).select(
        "row_id", col("component").alias("donor_id"), "donor_rows"
    )


def affiliated_filers(covers: DataFrame) -> DataFrame:
    """Group filers linked, directly or transitively, by a shared phone number or street address."""
    contacts = (
        attributed(covers).select("filerid", "phone", "address1", "zipcode").distinct()
    )
    records = contacts.select(
        col("filerid").alias("node"),
        phone_digits("phone").alias("phone"),
        *street_and_zip(),
    )
    components = cluster_by_shared_keys(
        build_exact_match_keys(
            records, {"same_phone": ("phone",), "same_address": ("street", "zip")}
        )
    )
    # Add 1 because the components omit each group's root node.
    sizes = components.groupBy("component").agg((count("*") + 1).alias("group_size"))
    filers = with_component(
        attributed(covers).select("filerid").distinct(), "filerid", components
    )
    with_sizes = lookup_join(filers, sizes, ["component"], "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.withColumnRenamed("component", "group_id")


def similar_payee_names(expense: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Find all pairs of payee names whose trigram sets have a similarity of at least ``min_similarity``."""
    names = checkpoint(
        expense.select(upper_trim("expname").alias("name")).distinct()
    ).filter("length(name) >= 3")
    trigrams = "array_distinct(transform(sequence(1, length(name) - 2), start -> substr(name, start, 3)))"
    return find_similar_rows(
        names.selectExpr("name", f"{trigrams} AS items"), min_similarity
    )
