"""Filer models built on contribution data: party prediction, segmentation and fundraising forecasts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
)

from tallyhouse.functions.money import or_zero, safe_ratio, total, sum_or_zero
from tallyhouse.functions.text import out_of_state
from tallyhouse.models.learning import (
    assemble_features,
    is_holdout_id,
    fit_logistic_probability,
    subset,
)
from tallyhouse.networks.shared_donors import build_donor_edges, get_major_party_filers
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.schemas import (
    CASH_SECTIONS,
    FULL_REPORT_PERIODS,
    MAJOR_PARTIES,
    REPORT_KEY,
)
from tallyhouse.scratch import checkpoint, materialize_and_count
from tallyhouse.views import attributed, select_contributions

# Strength of the shrinkage prior: a filer's own history is blended with this many reports from an average filer.
_PRIOR_REPORTS = 3
# Scale of the logistic distribution assumed for log amounts around their expected value.
_LOG_AMOUNT_SPREAD = 0.6


def predict_filer_party(
    covers: DataFrame, contrib: DataFrame, hops: int = 2
) -> DataFrame:
    """Predict each filer's major party from its donors' other recipients, including filers with no stated party.

    Runs ``hops`` rounds of message passing on the donor-filer graph, then fits a logistic regression to convert the
    evidence into probabilities. Messages are never sent back along the edge they arrived on, which avoids leaking a
    training filer's own label into its evidence.
    """
    recipients = (
        select_contributions(contrib)
        .select("filerid")
        .distinct()
        .join(get_major_party_filers(covers), "filerid", "left")
    )
    filers = checkpoint(
        recipients.withColumn("subset", subset("party", is_holdout_id("filerid")))
    )
    train_labels = filers.filter("subset = 'train'").selectExpr(
        "filerid", "2 * lean - 1 AS side"
    )

    edges = lookup_join(
        build_donor_edges(contrib).filter("donor_filers > 1"),
        train_labels,
        ["filerid"],
        "left",
    )
    votes = _compute_donor_votes(edges.withColumn("message", or_zero("side")))
    for _ in range(hops - 1):
        beliefs = lookup_join(votes, _sum_votes(votes), ["filerid"])
        votes = _compute_donor_votes(
            beliefs.withColumn("message", expr("coalesce(side, tanh(evidence - vote))"))
        )

    with_evidence = filers.join(_sum_votes(votes), "filerid", "left")
    scored = checkpoint(
        with_evidence.withColumn("strength", asinh(or_zero("evidence")))
    )
    probability = F.round(
        fit_logistic_probability(
            scored.filter("subset = 'train'"), ["strength"], col("lean") == 1
        ),
        6,
    )
    first_party, second_party = MAJOR_PARTIES
    return scored.select(
        "filerid",
        col("party").alias("stated_party"),
        "subset",
        probability.alias(f"{second_party.lower()}_chance"),
        when(probability > 0.5, second_party)
        .otherwise(first_party)
        .alias("predicted_party"),
    )


def _compute_donor_votes(messages: DataFrame) -> DataFrame:
    with_totals = lookup_join(
        messages,
        messages.groupBy("donor_id").agg(F.sum("message").alias("heard")),
        ["donor_id"],
    )
    vote_expr = "(heard - message) / donor_filers AS vote"
    return checkpoint(
        with_totals.selectExpr("filerid", "donor_id", "donor_filers", "side", vote_expr)
    )


def _sum_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy("filerid").agg(F.sum("vote").alias("evidence"))


def segment_filers(
    contrib: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster filers with k-means on their shares of itemised contributions from each section and from out of state."""
    sources = {
        f"share_{section.lower()}": col("section") == section
        for section in CASH_SECTIONS
    }
    sources["share_outside"] = out_of_state("state")
    shares = (
        safe_ratio(sum_or_zero(when(is_source, col("amount"))), total("amount")).alias(
            name
        )
        for name, is_source in sources.items()
    )
    filers = (
        select_contributions(contrib)
        .filter("amount > 0")
        .groupBy("filerid")
        .agg(*shares)
    )
    features, filer_count = materialize_and_count(
        checkpoint,
        filers.select("*", assemble_features(list(sources))).sortWithinPartitions(
            "filerid"
        ),
    )
    if not filer_count:
        return filers.withColumn("segment", lit(0))
    model = KMeans(
        k=num_segments, seed=seed, tol=1e-3, maxIter=30, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")


def forecast_fundraising(
    covers: DataFrame, contrib: DataFrame, year: int = 2014
) -> DataFrame:
    """Forecast itemised cash for each full report in ``year`` from prior years, alongside the ``actual`` amount.

    A two-part (hurdle) model estimates the probability that a report itemises anything, and the log amount if it does.
    Each estimate is a seasonal baseline for the period and year parity, plus a filer effect shrunk toward zero. The
    forecast is the median of the resulting mixture, which is 0 for a report that is more likely empty than not.
    """
    cover_rows = attributed(covers).select(*REPORT_KEY, "row_id")
    entries = union_all(
        [cover_rows, select_contributions(contrib).select(*REPORT_KEY, "amount")]
    )
    full_report_entries = entries.filter(
        col("period").isin(*FULL_REPORT_PERIODS) & (col("year") <= str(year))
    )
    report_totals = full_report_entries.groupBy(*REPORT_KEY).agg(
        greatest(total("amount"), lit(0)).alias("actual"),
        count("row_id").alias("covers"),
    )
    reports = checkpoint(
        report_totals.filter("covers > 0").withColumn(
            "parity", col("year").try_cast("int") % 2
        )
    )

    season_key = ["parity", "period"]
    history = reports.filter(col("year") < str(year)).selectExpr(
        "filerid",
        *season_key,
        "int(actual > 0) AS raises",
        "if(actual > 0, log1p(actual), NULL) AS size",
    )
    baselines = history.groupBy(*season_key).agg(
        avg("raises").alias("usual_raises"), avg("size").alias("usual_size")
    )

    def estimate_filer_effect(metric: str) -> Column:
        deviation = col(metric) - col(f"usual_{metric}")
        return (or_zero(F.sum(deviation)) / (count(deviation) + _PRIOR_REPORTS)).alias(
            f"own_{metric}"
        )

    def predict(metric: str) -> Column:
        # Fall back to the filer's mean when there is no baseline for this period and year parity.
        return coalesce(
            col(f"usual_{metric}") + col(f"own_{metric}"), f"mean_{metric}", lit(0)
        )

    filers = (
        lookup_join(history, baselines, season_key)
        .groupBy("filerid")
        .agg(
            estimate_filer_effect("raises"),
            estimate_filer_effect("size"),
            avg("raises").alias("mean_raises"),
            avg("size").alias("mean_size"),
        )
    )
    targets = lookup_join(
        reports.filter(col("year") == str(year)).join(filers, "filerid"),
        baselines,
        season_key,
        "left",
    )
    probability = least(predict("raises"), lit(1))
    median = when(
        probability > 0.5,
        expm1(predict("size") + _LOG_AMOUNT_SPREAD * log(2 * probability - 1)),
    )
    return targets.select(
        "filerid",
        "period",
        "actual",
        F.round(greatest(median, lit(0.0)), 2).alias("forecast"),
    )
