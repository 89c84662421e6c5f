"""Score the disclosure risk that corpus terms pose to protected entities, using only built-in Spark functions.

The measure is from Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016),
discounted by the probability that all co-occurrences of the term and the entity are coincidental:

    disclosure(term, entity) = (1 - log P(entity | term) / log P(entity)) * (1 - coincidence ** cooccurrences)

The score is 0 for a term that is independent of the entity, and approaches 1 for one that occurs often and only with
it. Probabilities are fractions of all *contexts*, and a term and an entity co-occur in every context containing both,
at any distance. A context is a document, except that documents containing entities are grouped with their exact and
near duplicates, since a reprinted article adds no evidence. The same formula applies to terms of any frequency.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.arrays import bind_once
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.scratch import materialize_and_count, stage
from tallyhouse.session import shuffle_partitions

# Two texts share an LSH band with probability 0.95 at a shingle similarity of 0.8, and 0.06 at a similarity of 0.5.
_SHINGLE_WORDS = 5
_BANDS = 16
_SHINGLES_PER_BAND = 8


@dataclass(frozen=True)
class DisclosureConfig:
    """Criteria for redacting terms in addition to the entities themselves."""

    generalise_from: float = 0.9
    """Minimum disclosure score at which a term is replaced by its class: name, number or word."""
    remove_from: float = 0.99
    """Minimum disclosure score at which a term is removed without revealing its class."""
    coincidence: float = 1 / 3
    """Probability that a co-occurrence is coincidental. Keeps terms with only one or two below the threshold."""
    near_chars: int = 80
    near_meetings: int = 4
    """Extra co-occurrences credited, in an entity's contexts, to a term ever found within ``near_chars`` of it."""
    tile_size: int = 500
    """Approximate rows per side in each tile of a context's entity-term join. Does not affect results."""


class DisclosingTerms(NamedTuple):
    """Terms whose disclosure score meets the redaction threshold."""

    in_contexts: DataFrame
    """Per-context scores: ``context``, ``term`` and ``disclosure``."""
    everywhere: DataFrame | None
    """Corpus-wide scores: ``term`` and ``disclosure``. None if no term could reach the threshold."""


def bands(words: Column) -> Column:
    """Compute LSH band hashes for near-duplicate detection. Each hashes the bottom-k shingles under its own seed."""

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - _SHINGLE_WORDS + 1, lit(1)))
        return array_distinct(
            transform(
                starts, lambda start: xxhash64(F.slice(tokens, start, _SHINGLE_WORDS))
            )
        )

    def hash_band(hashes: Column, seed: Column) -> Column:
        sorted_hashes = sort_array(
            transform(hashes, lambda shingle: xxhash64(shingle, seed))
        )
        return xxhash64(F.slice(sorted_hashes, 1, _SHINGLES_PER_BAND))

    seeds = sequence(lit(1), lit(_BANDS))
    return bind_once(
        bind_once(words, hash_shingles),
        lambda hashes: transform(seeds, lambda seed: hash_band(hashes, seed)),
    )


def assign_contexts(texts: DataFrame) -> DataFrame:
    """Assign each ``text_hash`` a ``context``: the smallest hash reachable within two hops through shared ``bands``."""
    banded = texts.select("text_hash", col("text_hash").alias("context"), "bands")
    for _ in range(2):
        members = banded.select("text_hash", "context", explode("bands").alias("band"))
        min_contexts = members.groupBy("band").agg(F.min("context").alias("context"))
        by_text = lookup_join(
            members.drop("context"), min_contexts.hint("shuffle_hash"), ["band"]
        ).groupBy("text_hash")
        banded = stage(
            by_text.agg(
                F.min("context").alias("context"), collect_list("band").alias("bands")
            )
        )
    return banded.drop("bands")


def find_disclosing_terms(
    entity_texts: DataFrame,
    term_counts: DataFrame,
    n_documents: int,
    config: DisclosureConfig,
) -> DisclosingTerms:
    """Find the terms to redact, given the corpus size and each ``term``'s document frequency (``documents``).

    ``entity_texts`` has one row per distinct text containing an entity, with its ``context``, number of ``copies``,
    distinct ``terms``, and ``mentions``. Each mention has an ``entity`` and the ``terms`` near it.
    """
    n_duplicates = entity_texts.agg(
        zeroifnull(F.sum("copies")) - count_distinct("context")
    ).first()[0]
    scorer = _DisclosureScorer(n_documents - n_duplicates, config)
    # Fingerprint of the set of contexts in which a term or entity occurs.
    fingerprint = struct(
        *(bit_xor(xxhash64("context", lit(seed))) for seed in range(2))
    ).alias("seen_in")

    context_entities = stage(
        entity_texts.select(
            "context", explode("mentions.entity").alias("entity")
        ).distinct()
    )
    entities = stage(
        context_entities.groupBy("entity").agg(
            count("*").alias("with_entity"), fingerprint
        )
    )
    context_terms = entity_texts.select(
        "context", "copies", explode("terms").alias("term")
    )
    context_terms = stage(
        context_terms.groupBy("context", "term").agg(F.sum("copies").alias("copies"))
    )
    terms = context_terms.groupBy("term").agg(
        count("*").alias("with_any"), F.sum("copies").alias("copies"), fingerprint
    )
    terms = terms.hint("shuffle_hash").join(term_counts, "term")
    terms = terms.selectExpr(
        "term", "with_any", "seen_in", "documents - copies + with_any AS with_term"
    )

    candidates = terms.filter(scorer.suffices(scorer.at_best(config.near_meetings)))
    is_global_candidate = scorer.suffices(scorer.at_best())
    candidates, n_global_candidates = materialize_and_count(
        stage, candidates, is_global_candidate
    )
    context_terms = stage(
        lookup_join(
            context_terms.drop("copies"),
            candidates.select("term").hint("shuffle_hash"),
            ["term"],
            "left_semi",
        )
    )
    nearby_pairs = entity_texts.select(inline("mentions")).select(
        "entity", explode("terms").alias("term")
    )
    return DisclosingTerms(
        _score_nearby_terms(
            nearby_pairs, entities, context_entities, candidates, context_terms, scorer
        ),
        (
            _score_cooccurring_terms(
                entities,
                context_entities,
                candidates.filter(is_global_candidate),
                context_terms,
                scorer,
            )
            if n_global_candidates
            else None
        ),
    )


@dataclass(frozen=True)
class _DisclosureScorer:
    """Scores a term that occurs in ``with_term`` of all ``contexts``, ``with_any`` of which contain an entity."""

    contexts: int
    rule: DisclosureConfig

    def certainty(self, cooccurrences: Column) -> Column:
        return 1 - F.pow(lit(self.rule.coincidence), cooccurrences)

    def disclosure(
        self, cooccurrences: Column, entity_freq: Column, extra_cooccurrences: int = 0
    ) -> Column:
        # An entity that occurs in every context has zero information content, so its score is null.
        residual_ratio = try_divide(
            log(col("with_term") / cooccurrences), log(lit(self.contexts) / entity_freq)
        )
        return (
            (1 - residual_ratio) * self.certainty(cooccurrences + extra_cooccurrences)
        ).alias("disclosure")

    def at_best(self, extra_cooccurrences: int = 0) -> Column:
        """Return the score's upper bound, reached by an entity occurring in exactly the ``with_any`` contexts."""
        return self.disclosure(col("with_any"), col("with_any"), extra_cooccurrences)

    def suffices(self, disclosure: Column) -> Column:
        return disclosure >= self.rule.generalise_from


def _score_nearby_terms(
    nearby_pairs: DataFrame,
    entities: DataFrame,
    context_entities: DataFrame,
    terms: DataFrame,
    context_terms: DataFrame,
    scorer: _DisclosureScorer,
) -> DataFrame:
    """Score each ``term`` against each nearby ``entity``, counting co-occurrences over the term's contexts."""

    def score_pair(cooccurrences: Column) -> Column:
        return scorer.disclosure(
            cooccurrences, col("with_entity"), scorer.rule.near_meetings
        )

    pair_keys = ["entity", "term"]
    pairs = lookup_join(
        lookup_join(nearby_pairs.distinct(), terms.drop("seen_in"), ["term"]),
        entities.drop("seen_in"),
        ["entity"],
    )
    pairs = pairs.filter(scorer.suffices(score_pair(least("with_any", "with_entity"))))
    cooccurrences = stage(
        lookup_join(context_terms, pairs, ["term"]).join(
            context_entities, ["context", "entity"], "left_semi"
        )
    )
    scores = cooccurrences.groupBy(*pair_keys, "with_entity", "with_term").agg(
        score_pair(count("*"))
    )
    risky_pairs = scores.filter(scorer.suffices(col("disclosure"))).select(
        *pair_keys, "disclosure"
    )
    return (
        lookup_join(cooccurrences, risky_pairs, pair_keys)
        .groupBy("context", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _score_cooccurring_terms(
    entities: DataFrame,
    context_entities: DataFrame,
    terms: DataFrame,
    context_terms: DataFrame,
    scorer: _DisclosureScorer,
) -> DataFrame:
    """Return each ``term``'s maximum disclosure score over all co-occurring entities, if it meets the threshold.

    A term with exactly the same contexts as an entity, such as a name in a list of people, is scored directly. For the
    rest, entities and terms are each deduplicated by context set, so only one representative of each set is joined.
    """
    frequent_entities = entities.filter(
        scorer.suffices(scorer.certainty(col("with_entity")))
    )
    entity_groups = stage(
        frequent_entities.groupBy("seen_in", "with_entity").agg(
            F.min("entity").alias("entity")
        )
    )
    matched_terms, unmatched_terms = (
        lookup_join(terms, entity_groups.select("seen_in"), ["seen_in"], how)
        for how in ("left_semi", "left_anti")
    )
    term_groups = unmatched_terms.groupBy("seen_in").agg(F.min("term").alias("term"))
    cooccurrences = _tiled_join(
        stage(lookup_join(context_entities, entity_groups.drop("seen_in"), ["entity"])),
        stage(lookup_join(context_terms, term_groups, ["term"]).drop("term")),
        scorer.rule.tile_size,
    )
    counts = cooccurrences.groupBy("seen_in", "entity", "with_entity").agg(
        count("*").alias("with_both")
    )
    min_entity_freqs = counts.groupBy("seen_in", "with_both").agg(
        F.min("with_entity").alias("with_entity")
    )
    unmatched_stats = lookup_join(unmatched_terms, min_entity_freqs, ["seen_in"])
    scores = [
        matched_terms.select("term", scorer.at_best()),
        unmatched_stats.select(
            "term", scorer.disclosure(col("with_both"), col("with_entity"))
        ),
    ]
    risky_terms = union_all(scores).filter(scorer.suffices(col("disclosure")))
    return risky_terms.groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _tiled_join(left: DataFrame, right: DataFrame, tile_size: int) -> DataFrame:
    """Join on ``context``, splitting both sides of a large context into tiles to spread skewed keys across tasks."""
    sides = {"left_tile": left, "right_tile": right}
    tagged = union_all(
        df.select("context", lit(1).alias(tile)) for tile, df in sides.items()
    )
    tile_counts = tagged.groupBy("context").agg(
        *(ceil(count(tile) / tile_size).alias(f"{tile}s") for tile in sides)
    )
    tile_counts = stage(tile_counts.filter("left_tiles > 0 AND right_tiles > 0"))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        salt = pmod(xxhash64(*df.columns), f"{side}s").alias(side)
        other_tiles = explode(sequence(lit(0), col(f"{other_side}s") - 1)).alias(
            other_side
        )
        replicated = lookup_join(df, tile_counts, ["context"]).select(
            *df.columns, salt, other_tiles
        )
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), "context", *sides
        )

    return (
        salt_and_replicate(*sides)
        .join(salt_and_replicate(*reversed(sides)), ["context", *sides])
        .drop(*sides)
    )
