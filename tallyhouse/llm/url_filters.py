"""URL allowlist and blocklist filtering for any number of rules, using only built-in Spark functions.

A rule consists of a regular expression and the literal tokens that every matching URL must contain. Each rule is
indexed by its token that appears in the fewest URLs. An equi-join on tokens then finds a small set of candidate rules
per URL, and only their regular expressions are evaluated.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.operators.relational import lookup_join
from tallyhouse.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Catch-all token added to every URL, used to index rules that have no literal tokens.
_ANY_TOKEN = ""
_VERDICT_COLUMNS = ("host", "path", "rule", "pattern", "verdict")


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile ``verdict``, ``host`` and ``path`` rows into site rules.

    A rule matches its host and all subdomains (case-insensitive) when its path is a prefix of the URL's path
    (case-sensitive). Null paths are treated as empty, and rules without a host are ignored.
    """
    host = _ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?![^/])"),
        _escape_regex(path),
    )
    tokens = _extract_literal_tokens(
        concat(lit("."), host, lit("/"), _ascii_lower(path))
    )
    return _select_rule_columns(
        sites.filter("host <> ''"), concat(host, path), regex, tokens, is_site=True
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile ``verdict`` and ``pattern`` rows in Adblock filter syntax into rules, ignoring empty patterns.

    Patterns match anywhere in a URL and are case-insensitive. ``*`` matches any text, and ``^`` matches a separator or
    the end of the URL. ``|`` anchors the pattern to the start or end of the URL, and a leading ``||`` anchors it to
    the start of the host or one of its labels.
    """
    pattern = _ascii_lower(col("pattern"))
    body = _escape_regex(regexp_replace(pattern, r"\A\|\|?|\|\z", ""))
    body = replace(body, lit(r"\^"), lit(r"(?:[^a-z0-9_.%-]|\z)"))
    # Atomic groups commit to the first match of each literal segment, so wildcards never backtrack.
    body = replace(body, lit(r"\*"), lit(")(?>.*?"))
    start = when(pattern.startswith("||"), r"[^:/?#]*://(?:[^/?#]*?[.@])??").when(
        pattern.startswith("|"), ""
    )
    end = when(pattern.endswith("|"), r"\z)").otherwise(")")
    regex = concat(lit(r"(?s)\A(?>"), start.otherwise(".*?"), body, end)
    nonempty = patterns.filter("pattern <> ''")
    return _select_rule_columns(
        nonempty, col("pattern"), regex, _extract_literal_tokens(pattern), is_site=False
    )


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` columns based on each row's ``url``.

    ``rule`` is the longest matching site rule and determines the verdict; ties go to block. ``pattern`` is the longest
    matching allow pattern, falling back to the longest block pattern, and determines the verdict when no site rule
    matches. Unmatched URLs are allowed. URLs that are null or lack ``://`` get an empty host and path. All rows are
    preserved, including duplicates, and duplicate rules have no effect. Empty input returns no rows.
    """
    url = coalesce(col("url"), lit(""))
    urls = stage(pages.select(url.alias("url")).distinct())
    token_array = array_distinct(
        array_append(split(_ascii_lower(col("url")), "[^a-z0-9]+"), _ANY_TOKEN)
    )
    url_tokens = urls.select("url", explode(token_array).alias("token"))

    # Materialize the index so that Spark knows its size and broadcasts it only if it is small.
    candidates = url_tokens.join(stage(index_rules(rules, url_tokens)), "token")
    match_target = when(
        col("is_site"), concat(extract_host(url), extract_path(url))
    ).otherwise(_ascii_lower(url))
    length = F.length("name")
    is_allow = col("verdict") == ALLOW
    best_matches = (
        candidates.filter(regexp_like(match_target, col("expression")))
        .groupBy("url")
        .agg(
            F.max(
                when(col("is_site"), struct(length, ~is_allow, "name", "verdict"))
            ).alias("site"),
            F.max(
                when(~col("is_site"), struct(is_allow, length, "name", "verdict"))
            ).alias("pattern"),
        )
    )

    base_df = pages.drop(*_VERDICT_COLUMNS)
    match_col = unique_column_name(base_df, "winners")
    joined = base_df.join(
        best_matches.select(struct("*").alias(match_col)),
        url == col(match_col)["url"],
        "left",
    )
    site = col(match_col)["site"]
    pattern = col(match_col)["pattern"]
    verdict = coalesce(site["verdict"], pattern["verdict"], lit(ALLOW))
    output_columns = (
        extract_host(url),
        extract_path(url),
        site["name"],
        pattern["name"],
        verdict,
    )
    return joined.withColumns(dict(zip(_VERDICT_COLUMNS, output_columns))).drop(
        match_col
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token`` in ``url_tokens``, preferring the longest on ties."""
    frequencies = url_tokens.groupBy("token").count()
    rule_tokens = lookup_join(
        rules.withColumn("token", explode_outer("tokens")),
        frequencies,
        ["token"],
        "left",
    )
    rarest = min_by("token", struct(zeroifnull("count"), -F.length("token"), "token"))
    token = coalesce(rarest, lit(_ANY_TOKEN)).alias("token")
    return rule_tokens.groupBy("name", "is_site", "verdict", "expression").agg(token)


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path that follows the host, up to the first ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _select_rule_columns(
    df: DataFrame, name: Column, regex: Column, tokens: Column, is_site: bool
) -> DataFrame:
    verdict_error = raise_error(f"The verdict of a rule must be {ALLOW} or {BLOCK}.")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    columns = {
        "name": name,
        "is_site": lit(is_site),
        "verdict": verdict,
        "expression": regex,
        "tokens": tokens,
    }
    return df.select(*columns.values()).toDF(*columns)


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract complete tokens: alphanumeric runs not adjacent to a wildcard or an unanchored end of the pattern."""
    return regexp_extract_all(pattern, lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
