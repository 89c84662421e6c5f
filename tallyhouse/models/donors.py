"""Individual donor models: retention prediction and filer recommendation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    flatten,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.models.learning import fit_logistic_probability
from tallyhouse.operators.ordered import group_sum, row_number, scan_groups
from tallyhouse.operators.relational import (
    hint_shuffle_join,
    arg_max,
    lookup_join,
    top_k,
    union_all,
)
from tallyhouse.schemas import INDIVIDUAL_SECTIONS
from tallyhouse.scratch import checkpoint, materialize_and_count, stage
from tallyhouse.views import DONOR_KEY, select_donations

# Donor features as of year end. Elections fall in even years, so the year's parity matters.
_RETENTION_FEATURES = {
    "log_rows": "ln(records)",
    "log_filers": "ln(filers)",
    "log_amount": "log1p(greatest(amount, 0))",
    "log_earlier_years": "log1p(earlier_years)",
    "log_earlier_rows": "log1p(coalesce(earlier_records, 0))",
    "gave_year_before": "int(previous_year <=> year - 1)",
    "odd_year": "year % 2",
}
# Smoothing term added to the score denominator, so a single-donor community does not produce overconfident scores.
_ANCHOR_PRIOR = 5
# A community's votes are divided by its voter count to this power, so one popular filer does not absorb all others.
_SIZE_DAMPING = 0.25
# Maximum number of community candidates a donor can have and still be processed as arrays in a single row.
_PROPOSALS_PER_ROW = 150
_SCORE_DIGITS = 15


def predict_donor_return(contrib: DataFrame, year: int = 2013) -> DataFrame:
    """Predict the probability (``chance``) that each individual donor in ``year`` gives again the following year.

    The model is trained on donor history up to ``year``. Later rows affect only ``returned``, the actual outcome.
    """
    donations = select_donations(contrib, INDIVIDUAL_SECTIONS).filter(
        col("year").rlike(r"\A[0-9]{4}\z")
    )
    yearly_totals = donations.groupBy(
        *DONOR_KEY, col("year").cast("int").alias("year")
    ).agg(
        count("*").alias("records"),
        count_distinct("filerid").alias("filers"),
        F.sum("amount").alias("amount"),
    )
    # There is one row per donor and year at this point.
    donor_window = Window.partitionBy(*DONOR_KEY).orderBy("year")
    prior_years_window = donor_window.rowsBetween(Window.unboundedPreceding, -1)
    histories = yearly_totals.withColumns(
        {
            "earlier_years": count("*").over(prior_years_window),
            "earlier_records": F.sum("records").over(prior_years_window),
            "previous_year": lag("year").over(donor_window),
            "returned": lead("year").over(donor_window).eqNullSafe(col("year") + 1),
        }
    )
    features = (
        f"{expression} AS {name}" for name, expression in _RETENTION_FEATURES.items()
    )
    examples = checkpoint(
        histories.filter(col("year") <= year).selectExpr(
            *DONOR_KEY, "year", "returned", *features
        )
    )
    probability = fit_logistic_probability(
        examples.filter(col("year") < year), list(_RETENTION_FEATURES), col("returned")
    )
    return examples.filter(col("year") == year).select(
        *DONOR_KEY, "returned", F.round(probability, 6).alias("chance")
    )


def recommend_filers(
    contrib: DataFrame, year: int = 2014, k: int = 5, iterations: int = 2
) -> DataFrame:
    """Recommend the top ``k`` new filers to each individual who donated before ``year``.

    Candidates are filers with individual donations in the previous year. Donors and filers are clustered into
    communities, each of which ranks candidates by donor count. Each community (``anchor``) of a donor's filers supplies
    its top ``k`` candidates the donor has not given to, and a global popularity ranking is the fallback. A candidate's
    score is the sum of its shares in the communities that supply it, weighted by the donor's filer count in each.
    Cost is linear in the number of donor-filer edges: no donor pairs or filer pairs are generated.
    """
    history = select_donations(contrib, INDIVIDUAL_SECTIONS).filter(
        col("year") < str(year)
    )
    is_recent = bool_or(col("year") == str(year - 1)).alias("recent")
    edges = stage(
        _add_donor_ids(
            history.groupBy(*DONOR_KEY, "filerid").agg(
                count("*").alias("records"), is_recent
            )
        )
    )
    donor_communities, filer_communities = _propagate_community_labels(
        edges, iterations
    )
    rankings = stage(_rank_filers(edges, donor_communities))
    max_filers = _PROPOSALS_PER_ROW // max(k, 1)

    def select_donors(condition: Column) -> tuple[DataFrame, DataFrame]:
        selected = edges.filter(condition)
        return lookup_join(selected, filer_communities, ["filerid"]), selected.filter(
            "is_first"
        ).select("donor_id", *DONOR_KEY)

    has_short_history = col("filers") <= max_filers
    top_rankings = rankings.filter(col("rank") <= k + max_filers)
    return union_all(
        [
            _recommend_for_short_histories(
                *select_donors(has_short_history), top_rankings, k
            ),
            _recommend_for_long_histories(
                *select_donors(~has_short_history), rankings, k
            ),
        ]
    )


def _add_donor_ids(edges: DataFrame) -> DataFrame:
    """Add ``donor_id`` (cheaper to shuffle than a name), a ``filers`` count, and ``is_first`` on one row per donor."""
    # Generate IDs after the shuffle so that a retried task's IDs cannot collide with another task's.
    partitioned = edges.repartition(*DONOR_KEY).withColumn(
        "tie_id", monotonically_increasing_id()
    )
    window = Window.partitionBy(*DONOR_KEY)
    with_ids = partitioned.withColumns(
        {"donor_id": F.min("tie_id").over(window), "filers": count("*").over(window)}
    )
    return with_ids.withColumn("is_first", col("tie_id") == col("donor_id")).drop(
        "tie_id"
    )


def _propagate_community_labels(
    edges: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each donor and each filer a community (``anchor``) by label propagation on the donor-filer graph.

    Each filer starts in its own community. A donor joins the community containing most of its filers, with ties going
    to the largest. Each filer then joins the community its donors vote for. Donors with only one filer do not vote.
    """
    filers = (
        edges.groupBy("filerid")
        .agg(count("*").alias("supporters"))
        .withColumn("anchor", col("filerid"))
    )
    for _ in range(max(iterations, 1)):
        with_sizes = lookup_join(
            filers,
            filers.groupBy("anchor").agg(F.sum("supporters").alias("size")),
            ["anchor"],
        )
        label_counts = (
            lookup_join(edges, with_sizes, ["filerid"])
            .groupBy("donor_id", "anchor", "size")
            .count()
        )
        donor_label = min_by(
            "anchor", struct(-col("count"), -col("size"), "anchor")
        ).alias("anchor")
        donors = stage(
            label_counts.groupBy("donor_id").agg(
                donor_label, (F.sum("count") > 1).alias("votes")
            )
        )

        voters = donors.filter("votes")
        votes = (
            lookup_join(edges, hint_shuffle_join(voters), ["donor_id"])
            .groupBy("filerid", "anchor")
            .count()
        )
        votes = lookup_join(
            votes, voters.groupBy("anchor").agg(count("*").alias("voters")), ["anchor"]
        )
        filer_label = arg_max(
            "anchor", col("count") / F.pow("voters", _SIZE_DAMPING)
        ).alias("winner")
        relabelled = filers.join(
            votes.groupBy("filerid").agg(filer_label), "filerid", "left"
        )
        filers = stage(
            relabelled.select(
                "filerid", "supporters", coalesce("winner", "anchor").alias("anchor")
            )
        )
    return donors.drop("votes"), filers.drop("supporters")


def _rank_filers(edges: DataFrame, donor_communities: DataFrame) -> DataFrame:
    """Rank candidate filers within each community, returning ``anchor``, ``rank``, ``filerid`` and ``score``.

    The global popularity ranking has a null ``anchor`` and a null ``score``.
    """
    filers = edges.groupBy("filerid").agg(
        count("*").alias("supporters"), bool_or("recent").alias("is_candidate")
    )
    candidates = filers.filter("is_candidate").drop("is_candidate")
    labelled_edges = lookup_join(
        edges, hint_shuffle_join(donor_communities), ["donor_id"]
    )
    by_community = labelled_edges.groupBy("anchor", "filerid").agg(
        count("*").alias("supporters")
    )

    supporters = col("supporters")
    entries = union_all(
        [
            lookup_join(
                by_community, candidates.select("filerid"), ["filerid"], "left_semi"
            ),
            candidates,
        ]
    )
    scans = {"rank": row_number(), "evidence": group_sum(supporters)}
    ranked = scan_groups(
        stage(entries.withColumn("falling", -supporters)),
        ["anchor"],
        ["falling", "filerid"],
        **scans,
    )
    # Use decimal scores so that sums do not depend on the order of addition.
    score = when(isnotnull("anchor"), supporters / (col("evidence") + _ANCHOR_PRIOR))
    return ranked.select(
        "anchor",
        "rank",
        "filerid",
        score.cast(f"decimal(18, {_SCORE_DIGITS})").alias("score"),
    )


def _recommend_for_short_histories(
    edges: DataFrame, names: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Build recommendations for donors with few filers, keeping candidates in arrays and exploding only the top ``k``.

    For a donor with ``n`` filers, the top ``k`` unseen entries are always within a ranking's first ``k + n``.
    """

    def select_candidates(ranking_col: str, weight: Column | int) -> Column:
        unseen = F.filter(
            F.slice(ranking_col, 1, k + size("known")),
            lambda x: ~array_contains("known", x["filerid"]),
        )
        return transform(
            F.slice(unseen, 1, k), lambda x: x.withField("points", x["points"] * weight)
        )

    def build_sort_key(filerid: Column) -> Column:
        def merge(acc: Column, x: Column) -> Column:
            return make_key(acc["falling"] - x["points"], least(acc["rank"], x["rank"]))

        def make_key(negated_score: Column, rank: Column) -> Column:
            return struct(
                negated_score.alias("falling"),
                rank.alias("rank"),
                filerid.alias("filerid"),
            )

        filer_entries = F.filter("proposals", lambda x: x["filerid"] == filerid)
        return aggregate(
            filer_entries, make_key(lit(0).cast("long"), lit(None).cast("long")), merge
        )

    scaled_score = zeroifnull((col("score") * 10**_SCORE_DIGITS).cast("long")).alias(
        "points"
    )
    ranking_array = sort_array(
        collect_list(struct("rank", "filerid", scaled_score))
    ).alias("head")
    donors = edges.groupBy("donor_id").agg(
        collect_list("filerid").alias("known"), collect_list("anchor").alias("anchors")
    )
    donor_communities = donors.withColumn("anchor", explode(array_distinct("anchors")))
    weight = size("anchors") - size(array_remove("anchors", col("anchor")))
    with_rankings = lookup_join(
        donor_communities,
        rankings.groupBy("anchor").agg(ranking_array),
        ["anchor"],
        "left",
    )
    # The explode forces the ranking arrays to be trimmed here. Otherwise the groupBy sort would carry the full arrays.
    candidates = with_rankings.select(
        "donor_id",
        "known",
        explode(array(select_candidates("head", weight))).alias("proposals"),
    )
    donor_candidates = candidates.groupBy("donor_id").agg(
        first("known").alias("known"),
        flatten(collect_list("proposals")).alias("proposals"),
    )
    popularity_ranking = rankings.filter(isnull("anchor")).agg(ranking_array).scalar()
    with_names = donor_candidates.join(hint_shuffle_join(names), "donor_id").withColumn(
        "popular", popularity_ranking
    )
    with_fallback = with_names.withColumn(
        "proposals", concat("proposals", select_candidates("popular", 0))
    )
    top_filers = F.slice(
        sort_array(transform(array_distinct("proposals.filerid"), build_sort_key)), 1, k
    )["filerid"]
    recommendations = with_fallback.select(
        *DONOR_KEY, posexplode(top_filers).alias("place", "filerid")
    )
    return recommendations.withColumn("place", col("place") + 1)


def _recommend_for_long_histories(
    edges: DataFrame, names: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Build the same recommendations for histories of any length, without collecting a donor's filers into one row."""
    community_weights = edges.groupBy("donor_id", "anchor").agg(
        count("*").cast("int").alias("weight")
    )
    candidates = _generate_candidates(
        union_all([community_weights, names.select("donor_id")]), rankings, edges, k
    )
    score = F.sum(col("weight") * col("score")).alias("score")
    scores = candidates.groupBy("donor_id", "filerid").agg(
        score, F.min("rank").alias("rank")
    )
    recommendations = top_k(scores, ["donor_id"], [desc("score"), "rank", "filerid"], k)
    return recommendations.join(hint_shuffle_join(names), "donor_id").select(
        *DONOR_KEY, "place", "filerid"
    )


def _generate_candidates(
    donor_communities: DataFrame, rankings: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unseen filers for each donor and community, paginating through the rankings."""
    seen = hint_shuffle_join(edges.select("donor_id", "filerid", "records"))
    is_unseen = isnull("records")
    pages = []
    pending = donor_communities.withColumn("wanted", lit(k))
    has_pending = True
    start_rank = 1
    page_size = 2 * k
    while has_pending:
        ranks = pending.withColumn(
            "rank", explode(sequence(lit(start_rank), lit(start_rank + page_size - 1)))
        )
        candidates = lookup_join(ranks, rankings, ["anchor", "rank"])
        page = stage(candidates.join(seen, ["donor_id", "filerid"], "left"))
        pages.append(page.filter(is_unseen))
        progress = page.groupBy("donor_id", "anchor", "weight").agg(
            (F.max("wanted") - count_if(is_unseen)).alias("wanted"),
            (count("*") == page_size).alias("goes_on"),
        )
        pending, has_pending = materialize_and_count(
            stage, progress.filter("wanted > 0 AND goes_on").drop("goes_on")
        )
        start_rank = start_rank + page_size
        page_size = 4 * page_size
    return top_k(union_all(pages), ["donor_id", "anchor"], ["rank"], k)
