"""Detect and redact PII, and terms that could disclose it, using only built-in Spark functions.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. Each
term's disclosure risk is then scored from corpus statistics (see :mod:`tallyhouse.llm.disclosure`), and high-risk terms
are generalised or removed.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.arrays import bind_once
from tallyhouse.llm.arrays import (
    slice_text_blocks,
    binary_search_lookup,
    prefix_scan,
    split_text_blocks,
)
from tallyhouse.llm.corpus import document_key, text_or_empty, join_sparse_findings
from tallyhouse.llm.disclosure import (
    DisclosureConfig,
    bands,
    assign_contexts,
    find_disclosing_terms,
)
from tallyhouse.operators.relational import broadcast_if_small, lookup_join
from tallyhouse.scratch import materialize_and_count, stage

REMOVED, GENERALISED = "removed", "generalised"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_SPAN_ARRAY_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)


class _Detector(NamedTuple):
    kind: str
    needs: str
    """A cheap prefilter regex that must match for ``pattern`` to match."""
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)\z"),
    )


def _is_card(value: Column) -> Column:
    def luhn_addend(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    addends = transform(
        reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_addend
    )
    return length(_extract_digits(value)).between(12, 19) & (
        aggregate(addends, lit(0), operator.add) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change the matches. On long runs of matching characters they keep
# matching time linear and prevent stack overflows.
_DETECTORS = (
    _Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    _Detector(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    _Detector("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    _Detector("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
ENTITY_KINDS = tuple(detector.kind for detector in _DETECTORS)


def find_personal_data(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, each with ``kind``, ``start``, ``end`` and ``value``.

    Offsets are 0-based code point positions with exclusive ends. Spans are sorted by start, then by kind: entity spans
    (``ENTITY_KINDS``), which may overlap, followed by ``removed`` or ``generalised`` term spans, which never overlap
    another span. Null or empty text has no spans, and texts are never truncated. Rows with null or duplicate ids are
    treated as ordinary documents. Other columns are ignored, and empty input returns no rows.
    """
    annotated, spans_col = _with_spans(docs.select("doc_id", "text"), config)
    return annotated.select("doc_id", col(spans_col).alias("spans"))


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Replace the spans :func:`find_personal_data` finds in ``text`` with placeholders like ``[email]`` or ``[name]``.

    All rows and other columns are preserved, and null text stays null.
    """
    annotated, spans_col = _with_spans(docs, config)
    text = col("text")
    return annotated.withColumn(
        "text", bind_once(col(spans_col), lambda spans: _redact_spans(text, spans))
    ).drop(spans_col)


def find_entity_spans(text: Column) -> Column:
    """Return protected entity spans in non-null text: for each kind, the leftmost matches that pass validation."""

    def find_valid_spans(rank: int, detector: _Detector) -> Column:
        matches = _find_match_spans(
            text, detector.pattern, rank, lambda value: lit(detector.kind)
        )
        return _spans_if(
            text.rlike(detector.needs),
            F.filter(matches, lambda span: detector.accepts(span["value"])),
        )

    spans = concat(
        *(find_valid_spans(rank, detector) for rank, detector in enumerate(_DETECTORS))
    )
    return _spans_if(text.rlike("[0-9@]"), sort_array(spans))


def _with_spans(docs: DataFrame, config: DisclosureConfig) -> tuple[DataFrame, str]:
    """Add a column of detected spans and return the DataFrame along with the new column's name."""
    joined, col_name = join_sparse_findings(docs, _find_term_actions(docs, config))
    text = text_or_empty()
    actions = col(col_name)["actions"]
    terms = _find_match_spans(
        text,
        f"{_TERM_CHARACTER}+",
        len(_DETECTORS),
        lambda value: binary_search_lookup(actions, value),
    )
    flagged_terms = _spans_if(
        actions.isNotNull(), F.filter(terms, lambda term: term["kind"].isNotNull())
    )
    spans = bind_once(
        sort_array(concat(find_entity_spans(text), flagged_terms)),
        _drop_overlapping_terms,
    )
    return joined.withColumn(col_name, spans), col_name


def _drop_overlapping_terms(spans: Column) -> Column:
    def should_keep(span: Column, index: Column, max_ends: Column) -> Column:
        next_start = coalesce(get(spans, index + 1)["start"], span["end"])
        return span["kind"].isin(*ENTITY_KINDS) | (
            (max_ends[index] <= span["start"]) & (span["end"] <= next_start)
        )

    return bind_once(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda span, index: should_keep(span, index, max_ends)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end of the first 0, 1, 2, ... spans. Spans can nest, so the last end may not be the largest."""
    return prefix_scan(spans["end"], greatest)


def _find_term_actions(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return ``actions``, sorted (original spelling, action) pairs, for each document ``key`` with terms to redact."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    entity_docs = stage(_extract_entity_mentions(texts, config.near_chars))
    first_values = (
        first(name).alias(name) for name in ("spellings", "mentions", "bands")
    )
    distinct_texts = stage(
        entity_docs.groupBy("key.text_hash").agg(
            count("*").alias("copies"), *first_values
        )
    )
    distinct_texts = stage(
        distinct_texts.join(
            assign_contexts(distinct_texts).hint("shuffle_hash"), "text_hash"
        )
    )

    doc_terms = texts.select(
        explode(_normalise_terms(_distinct_words(col("text")))).alias("term")
    )
    term_counts = doc_terms.groupBy("term").agg(count("*").alias("documents"))
    with_terms = distinct_texts.withColumn("terms", _normalise_terms(col("spellings")))
    context_terms, global_terms = find_disclosing_terms(
        with_terms, term_counts, texts.count(), config
    )

    def explode_spellings(df: DataFrame, spellings: Column) -> DataFrame:
        return df.withColumn("spelling", explode(spellings)).withColumn(
            "term", lower("spelling")
        )

    context_matches = lookup_join(
        explode_spellings(distinct_texts, col("spellings")),
        context_terms.hint("shuffle_hash"),
        ["context", "term"],
    )
    per_text = context_matches.groupBy("text_hash").agg(
        collect_list(struct("spelling", "disclosure")).alias("found")
    )
    flagged_terms = lookup_join(
        entity_docs.select("key", "key.text_hash"), per_text, ["text_hash"]
    ).select("key", inline("found"))
    global_terms, num_global_terms = (
        (None, 0)
        if global_terms is None
        else materialize_and_count(stage, global_terms)
    )
    if num_global_terms:
        global_matches = lookup_join(
            explode_spellings(texts, _distinct_words(col("text"))),
            broadcast_if_small(global_terms, num_global_terms),
            ["term"],
        )
        flagged_terms = flagged_terms.unionByName(
            global_matches.select(*flagged_terms.columns)
        )

    action = when(F.max("disclosure") >= config.remove_from, REMOVED).otherwise(
        GENERALISED
    )
    term_actions = flagged_terms.groupBy("key", "spelling").agg(action.alias("fate"))
    actions = sort_array(
        collect_list(struct(col("spelling").alias("key"), col("fate").alias("value")))
    )
    return stage(term_actions.groupBy("key").agg(actions.alias("actions")))


def _extract_entity_mentions(texts: DataFrame, window_chars: int) -> DataFrame:
    """Return one row per document containing an entity, with its term ``spellings``, ``bands`` and ``mentions``.

    Each mention has an ``entity`` hash and the ``terms`` that lie entirely within ``window_chars`` of the entity.
    """
    text = col("text")

    def build_mention(blocks: Column, span: Column) -> Column:
        # Read one extra character on each side. A term that includes it extends past the window and is dropped.
        before = lpad(
            slice_text_blocks(
                blocks,
                greatest(span["start"] - window_chars - 1, lit(0)),
                span["start"],
            ),
            window_chars + 1,
            " ",
        )
        after = rpad(
            slice_text_blocks(blocks, span["end"], span["end"] + window_chars + 1),
            window_chars + 1,
            " ",
        )
        window_text = regexp_replace(
            concat_ws(" ", before, after),
            rf"^{_TERM_CHARACTER}++|{_TERM_CHARACTER}++\z",
            "",
        )
        value = when(
            span["kind"].isin("card", "phone"), _extract_digits(span["value"])
        ).otherwise(lower(span["value"]))
        return struct(
            xxhash64(span["kind"], value).alias("entity"),
            _normalise_terms(_distinct_words(window_text)).alias("terms"),
        )

    mentions = bind_once(
        split_text_blocks(text),
        lambda blocks: transform("spans", lambda span: build_mention(blocks, span)),
    )
    fields = (
        _distinct_words(text).alias("spellings"),
        bands(_words(text)).alias("bands"),
        mentions.alias("mentions"),
    )
    features = array(struct(*fields))
    return texts.withColumn("spans", find_entity_spans(text)).select(
        "key", inline(when(size("spans") > 0, features))
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{_TERM_CHARACTER}+"), 0)


def _distinct_words(text: Column) -> Column:
    return array_distinct(_words(text))


def _normalise_terms(spellings: Column) -> Column:
    return array_remove(
        array_distinct(split(lower(array_join(spellings, " ")), " ")), ""
    )


def _spans_if(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPAN_ARRAY_TYPE))


def _find_match_spans(
    text: Column, pattern: str, rank: int, get_kind: Callable[[Column], Column]
) -> Column:
    """Return a span for each regex match. Offsets are cumulative sums of the match lengths and the gaps between them."""

    def compute_spans(parts: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            return struct(end - length(value), lit(rank), end, get_kind(value), value)

        lengths = transform(
            parts["values"],
            lambda value, index: length(parts["gaps"][index]) + length(value),
        )
        return zip_with(
            parts["values"],
            F.slice(prefix_scan(lengths, operator.add), 2, size(parts["values"])),
            build_span,
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    gaps = split(text, pattern)
    return bind_once(
        struct(values.alias("values"), gaps.alias("gaps")), compute_spans
    ).cast(_SPAN_ARRAY_TYPE)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_placeholder(span: Column) -> Column:
        value = span["value"]
        category = (
            when(value.rlike(r"^\p{N}"), "number")
            .when(value.rlike(r"^\p{Lu}"), "name")
            .otherwise("word")
        )
        return concat(
            lit("["),
            when(span["kind"] == GENERALISED, category).otherwise(span["kind"]),
            lit("]"),
        )

    def redact_blocks(blocks: Column) -> Column:
        # There is one more gap than there are spans, so zip_with pairs the trailing gap with a null span.
        def build_segment(gap_start: Column, span: Column) -> Column:
            return concat_ws(
                "",
                slice_text_blocks(
                    blocks, gap_start, coalesce(span["start"], length(text))
                ),
                build_placeholder(span),
            )

        return array_join(zip_with(_running_max_end(spans), spans, build_segment), "")

    return when(size(spans) == 0, text).otherwise(
        bind_once(split_text_blocks(text), redact_blocks)
    )
