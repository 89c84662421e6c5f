"""Filer analyses based on shared donors: overlap, co-giving, partisan lean and community detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.functions.text import make_scoped_id, split_scoped_id
from tallyhouse.operators.communities import find_communities
from tallyhouse.operators.graphs import iterate, propagate_values
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.ordered import group_min, group_sum, scan_groups
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.operators.similarity import find_overlapping_sets
from tallyhouse.schemas import CASH_SECTIONS, INDIVIDUAL_SECTIONS, MAJOR_PARTIES
from tallyhouse.scratch import checkpoint, materialize_and_count, stage
from tallyhouse.views import DONOR_KEY, attributed, select_donations, get_latest_covers


def build_donor_edges(
    contrib: DataFrame,
    sections: Sequence[str] = CASH_SECTIONS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Materialise one row per donor-filer pair: ``filerid``, a numeric ``donor_id`` and the ``donor_filers`` count.

    Columns in ``within``, such as the year, extend the donor key, so each combination counts as a separate donor.
    """
    donor_key = [*within, *DONOR_KEY]
    first_donations = (
        select_donations(contrib, sections)
        .groupBy(*donor_key, "filerid")
        .agg(F.min("row_id").alias("row_id"))
    )
    edges, edge_count = materialize_and_count(checkpoint, first_donations)
    scans = {"donor_id": group_min(col("row_id")), "donor_filers": group_sum(lit(1))}
    return stage(
        scan_groups(edges, donor_key, ["filerid"], edge_count, **scans).select(
            *within, "filerid", *scans
        )
    )


def get_major_party_filers(covers: DataFrame) -> DataFrame:
    """Return filers whose latest cover states a major ``party``, with ``lean`` 0 for the first and 1 for the second."""
    party_filers = get_latest_covers(covers, ["filerid"], "party").filter(
        col("party").isin(*MAJOR_PARTIES)
    )
    return party_filers.withColumn(
        "lean", (col("party") == MAJOR_PARTIES[1]).cast("double")
    )


def donor_overlap(
    contrib: DataFrame, min_shared: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Find all filer pairs whose sets of individual donors meet the ``min_shared`` and ``min_jaccard`` thresholds."""
    edges = build_donor_edges(contrib, INDIVIDUAL_SECTIONS)
    members = edges.selectExpr(
        "filerid AS set", "donor_id AS item", "donor_filers AS popularity"
    )
    # Duplicate row IDs can give two donors the same ID, in which case neither filer count is correct for that ID.
    donors_per_id = edges.groupBy("donor_id").agg(
        expr("round(sum(1 / donor_filers)) AS donors")
    )
    if not donors_per_id.filter("donors > 1").isEmpty():
        members = members.drop("popularity")
    return find_overlapping_sets(members, min_shared, min_jaccard).selectExpr(
        "least(set_a, set_b) AS filer_a",
        "greatest(set_a, set_b) AS filer_b",
        "if(set_a < set_b, size_a, size_b) AS donors_a",
        "if(set_a < set_b, size_b, size_a) AS donors_b",
        "shared",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def cogiving_sets(contrib: DataFrame, min_donors: int = 8) -> DataFrame:
    """Find all frequent itemsets of filers supported together by at least ``min_donors`` individuals in one year."""
    edges = build_donor_edges(contrib, INDIVIDUAL_SECTIONS, within=["year"]).filter(
        "donor_filers > 1"
    )
    basket_items = edges.select(
        col("donor_id").alias("basket"), make_scoped_id("year", "filerid").alias("item")
    )
    filerids = transform(sort_array("items"), lambda item: split_scoped_id(item)[1])
    return frequent_itemsets(basket_items, min_donors).select(
        split_scoped_id(col("items")[0])[0].alias("year"),
        array_join(filerids, ",").alias("filerids"),
        size("items").alias("set_size"),
        col("baskets").alias("donors"),
    )


def partisan_lean(
    covers: DataFrame, contrib: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score each filer's partisan lean by alternately averaging over each donor's filers and each filer's donors.

    Major-party filers are anchored at 0 or 1, and all others start at 0.5.
    """
    edges = build_donor_edges(contrib)
    donor_counts = edges.groupBy("filerid").agg(count("*").alias("donors"))
    filers = checkpoint(
        donor_counts.join(get_major_party_filers(covers), "filerid", "left").withColumn(
            "anchored", isnotnull("lean")
        )
    )

    unanchored_edges = lookup_join(edges, filers.filter("NOT anchored"), ["filerid"])
    to_filers = stage(
        unanchored_edges.selectExpr(
            "donor_id AS src", "filerid AS dst", "1 / donors AS weight"
        )
    )
    # Donors who give only to anchored filers cannot affect any score, so exclude them from the iterations.
    active_edges = lookup_join(
        edges,
        to_filers.selectExpr("src AS donor_id").distinct(),
        ["donor_id"],
        "left_semi",
    )
    to_donors = stage(
        active_edges.selectExpr(
            "filerid AS src", "donor_id AS dst", "1 / donor_filers AS weight"
        )
    )

    initial_leans = filers.selectExpr(
        "filerid AS node", "coalesce(lean, 0.5D) AS value"
    )
    anchors = filers.filter("anchored").selectExpr("filerid AS node", "lean AS value")
    leans = iterate(
        initial_leans,
        lambda current: propagate_values(
            to_filers, propagate_values(to_donors, current), plus=anchors
        ),
        iterations,
        checkpoint_every=2,
    )
    final_leans = leans.selectExpr("node AS filerid", "least(value, 1D) AS lean")
    return filers.select("filerid", "donors", "anchored").join(final_leans, "filerid")


def build_filer_affinities(contrib: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build filer edges (``src``, ``dst``, ``weight``): one per shared donor and one per year with a transfer.

    A donor's filers are each linked to the one with the fewest shared donors, which is the most informative, rather
    than pairwise. This keeps the output linear rather than quadratic in the number of donor-filer edges.
    """
    edges = build_donor_edges(contrib).filter("donor_filers > 1")
    with_counts = lookup_join(
        edges, edges.groupBy("filerid").agg(count("*").alias("donors")), ["filerid"]
    )
    hubs = with_counts.groupBy("donor_id").agg(
        min_by("filerid", struct("donors", "filerid")).alias("dst")
    )
    shared_donor_edges = (
        lookup_join(edges, hubs, ["donor_id"])
        .selectExpr("filerid AS src", "dst")
        .filter("src <> dst")
    )
    transfer_edges = transfers.selectExpr("giver AS src", "recipient AS dst")
    return union_all([shared_donor_edges, transfer_edges]).withColumn("weight", lit(1))


def filer_communities(covers: DataFrame, affinities: DataFrame) -> DataFrame:
    """Assign every filer to a community, identified by its minimum filer ID. Isolated filers form singletons.

    ``ties`` is the filer's weighted degree, and ``inside_share`` is the fraction of that weight within its community.
    """
    edges = checkpoint(affinities)
    communities = find_communities(edges)
    labelled_edges = lookup_join(
        lookup_join(edges, communities.toDF("src", "of_src"), ["src"]),
        communities.toDF("dst", "of_dst"),
        ["dst"],
    )
    endpoints = labelled_edges.selectExpr(
        "stack(2, src, of_src, dst, of_dst) AS (filerid, community)",
        "weight",
        "if(of_src = of_dst, weight, 0) AS inside",
    )
    filers = checkpoint(
        union_all([endpoints, attributed(covers).select("filerid")])
        .groupBy("filerid")
        .agg(
            coalesce(F.min("community"), "filerid").alias("community"),
            coalesce(F.sum("weight"), lit(0)).alias("ties"),
            (F.sum("inside") / F.sum("weight")).alias("inside_share"),
        )
    )
    blocs = filers.groupBy("community").agg(
        F.min("filerid").alias("bloc_id"), count("*").alias("bloc_size")
    )
    return lookup_join(filers, blocs, ["community"]).select(
        "filerid", "bloc_id", "bloc_size", "ties", "inside_share"
    )
