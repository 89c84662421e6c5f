"""Network analysis of transfers between filers.

Contributions record the contributing committee's name but not its filer ID, so transfers are matched by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, negative, nullif, when

from tallyhouse.functions.money import add_nulls_as_zero, safe_ratio, total, sum_or_zero
from tallyhouse.functions.text import (
    clean_name,
    upper_trim,
    has_text,
    out_of_state,
    make_scoped_id,
    split_scoped_id,
)
from tallyhouse.operators.components import strongly_connected_components
from tallyhouse.operators.graphs import (
    iterate,
    pagerank,
    shortest_paths_to,
    propagate_values,
)
from tallyhouse.operators.relational import (
    hint_shuffle_join,
    arg_max,
    lookup_join,
    union_all,
)
from tallyhouse.schemas import COMMITTEE_SECTIONS
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.views import attributed, select_contributions, in_sections


def filer_names(covers: DataFrame) -> DataFrame:
    """Map each ``name`` to its filer ID (``named``), excluding ambiguous names ever used by more than one filer."""
    named_covers = attributed(covers).filter(has_text("filername"))
    names = named_covers.select(
        upper_trim("filername").alias("name"), "filerid"
    ).distinct()
    filer_counts = names.groupBy("name").agg(
        F.min("filerid").alias("named"), count("*").alias("users")
    )
    return filer_counts.filter("users = 1").drop("users")


def _aggregate_received_transfers(contrib: DataFrame) -> DataFrame:
    contributions = select_contributions(contrib, COMMITTEE_SECTIONS)
    return contributions.groupBy(
        "year", "filerid", upper_trim("contributor").alias("name")
    ).agg(count("*").alias("transfers"), total("amount").alias("received"))


def _resolve_counterparty(totals: DataFrame, covers: DataFrame) -> DataFrame:
    return lookup_join(totals, filer_names(covers), ["name"]).filter("named <> filerid")


def committee_transfers(covers: DataFrame, contrib: DataFrame) -> DataFrame:
    """Build the transfer network's edges: yearly amounts received per giver and recipient, where positive."""
    # A giver can use several names, so aggregate again after resolving names to filer IDs.
    resolved = _resolve_counterparty(
        _aggregate_received_transfers(contrib), covers
    ).withColumnsRenamed({"named": "giver", "filerid": "recipient"})
    edges = resolved.groupBy("year", "giver", "recipient")
    return edges.agg(
        F.sum("transfers").alias("transfers"), total("received").alias("amount")
    ).filter("amount > 0")


def reconcile_transfers(
    covers: DataFrame, contrib: DataFrame, expense: DataFrame
) -> DataFrame:
    """Reconcile the yearly payments reported by each giver with the receipts reported by each recipient."""
    payments = attributed(expense).groupBy(
        "year", "filerid", upper_trim("expname").alias("name")
    )
    reported = _resolve_counterparty(
        union_all(
            [
                _aggregate_received_transfers(contrib),
                payments.agg(sum_or_zero("expamt").alias("paid")),
            ]
        ),
        covers,
    )
    directed = reported.selectExpr(
        "*",
        "if(paid IS NULL, named, filerid) AS giver",
        "if(paid IS NULL, filerid, named) AS recipient",
    )
    totals = directed.groupBy("year", "giver", "recipient").agg(
        *(total(side).alias(side) for side in ("paid", "received"))
    )
    difference = add_nulls_as_zero("received", negative("paid"))
    status = (
        when(isnull("received"), "only_paid")
        .when(isnull("paid"), "only_received")
        .when(difference == 0, "match")
        .otherwise("differs")
    )
    return totals.withColumns({"gap": difference, "status": status})


def _build_transfer_edges(transfers: DataFrame) -> DataFrame:
    edges = transfers.groupBy(col("giver").alias("src"), col("recipient").alias("dst"))
    return checkpoint(edges.agg(F.sum("amount").alias("weight")))


def transfer_influence(transfers: DataFrame, iterations: int = 20) -> DataFrame:
    """Score filers by PageRank on the transfer network, weighted by amount."""
    return pagerank(_build_transfer_edges(transfers), iterations).toDF(
        "filerid", "score", "givers", "recipients"
    )


def transfer_paths(transfers: DataFrame) -> DataFrame:
    """Return the shortest path length and next hop for each filer that can reach the largest recipient."""
    edges = _build_transfer_edges(transfers)
    received = edges.groupBy("dst").agg(F.sum("weight").alias("received"))
    target = received.agg(arg_max("dst", "received").alias("target")).dropna()
    return shortest_paths_to(edges.drop("weight"), target).toDF(
        "filerid", "target", "hops", "next_filerid"
    )


def circular_transfers(transfers: DataFrame) -> DataFrame:
    """Find rings of filers, defined as strongly connected components of each year's transfer network."""
    edges = checkpoint(
        transfers.select(
            make_scoped_id("year", "giver").alias("src"),
            make_scoped_id("year", "recipient").alias("dst"),
            "amount",
        )
    )
    members = strongly_connected_components(edges)
    member_edges = lookup_join(
        edges, hint_shuffle_join(members.toDF("src", "ring")), ["src"]
    )
    internal_edges = lookup_join(
        member_edges, hint_shuffle_join(members.toDF("dst", "ring")), ["dst", "ring"]
    )
    # Every member has an outgoing edge within its ring, so counting distinct sources gives the ring size.
    giver_totals = internal_edges.groupBy("ring", "src").agg(
        total("amount").alias("given")
    )
    rings = giver_totals.groupBy("ring").agg(
        count("*").alias("ring_size"), total("given").alias("ring_amount")
    )
    (year, filerid), (_, ring_id) = split_scoped_id("node"), split_scoped_id("ring")
    return lookup_join(members.toDF("node", "ring"), rings, ["ring"]).select(
        year.alias("year"),
        filerid.alias("filerid"),
        ring_id.alias("ring_id"),
        "ring_size",
        "ring_amount",
    )


def trace_outside_money(
    covers: DataFrame, contrib: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each filer's out-of-state funding share, both direct and traced through up to ``iterations`` hops.

    A transfer is assumed to have the same out-of-state share as its giver's total funding, regardless of its address.
    """
    committee_name = when(
        in_sections(COMMITTEE_SECTIONS), clean_name("contributor")
    ).alias("name")
    contributions = select_contributions(contrib).filter("amount > 0")
    totals = contributions.groupBy(
        "filerid", committee_name, out_of_state("state").alias("outside")
    ).agg(total("amount").alias("amount"))
    resolved = lookup_join(totals, filer_names(covers), ["name"], "left")
    sources = checkpoint(
        resolved.select(
            "filerid", nullif("named", "filerid").alias("giver"), "outside", "amount"
        )
    )

    out_of_state_amount = sum_or_zero(
        when(isnull("giver") & col("outside"), col("amount"))
    )
    filers = checkpoint(
        sources.groupBy("filerid").agg(
            total("amount").alias("raised"),
            safe_ratio(out_of_state_amount, total("amount")).alias("direct_share"),
        )
    )
    received = lookup_join(sources.filter(isnotnull("giver")), filers, ["filerid"])
    edges = stage(
        received.select("giver", "filerid", safe_ratio("amount", "raised")).toDF(
            "src", "dst", "weight"
        )
    )
    direct_shares = filers.selectExpr("filerid AS node", "direct_share AS value")
    traced_shares = iterate(
        direct_shares,
        lambda shares: propagate_values(edges, shares, plus=direct_shares),
        iterations - 1,
    )
    return filers.join(
        traced_shares.selectExpr("node AS filerid", "least(value, 1D) AS traced_share"),
        "filerid",
    )
