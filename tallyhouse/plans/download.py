"""Plan which files to download from the portals. The downloads themselves are left to a downstream consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, url_encode, when

from tallyhouse.schemas import PERIOD_KEY
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.listing import lookup_file_sizes
from tallyhouse.sources.portal import build_file_manifest
from tallyhouse.sources.tables import publish_table

SUMMARY_URL = "https://summary.example/totals?Filer="

# Files already downloaded: a table of ``file_path`` and ``size_bytes``, or a landing folder to look up target paths in.
LandedSource = DataFrame | str


def plan_fetches(
    targets: DataFrame, landed: LandedSource, responses: DataFrame, force: bool = False
) -> DataFrame:
    """Add ``landed_size``, ``remote_size`` and ``action`` to rows of ``target_path`` and ``url``.

    The action is ``fetch_new`` if no file exists at the path and ``fetch_changed`` if the sizes differ; a size that the
    server did not report defaults to 0. Otherwise it is ``cached``, or ``fetch_forced`` if ``force`` is set.
    """
    if isinstance(landed, str):
        targets = stage(targets)
        landed = lookup_file_sizes(
            targets.select(col("target_path").alias("file_path")), landed
        )
    landed_sizes = landed.select(
        col("file_path").alias("target_path"), col("size_bytes").alias("landed_size")
    )
    with_landed_size = targets.join(landed_sizes, "target_path", "left")
    with_sizes = with_landed_size.join(
        responses.select("url", "remote_size"), "url", "left"
    ).fillna({"remote_size": 0})
    action = (
        when(col("landed_size").isNull(), "fetch_new")
        .when(col("landed_size") != col("remote_size"), "fetch_changed")
        .otherwise("fetch_forced" if force else "cached")
    )
    return with_sizes.select(
        *targets.columns, "landed_size", "remote_size", action.alias("action")
    )


def _write_fetch_plan(plan: DataFrame, out_dir: str, table_name: str) -> DataFrame:
    plan = checkpoint(plan)
    publish_table(plan.filter(col("action") != "cached"), out_dir, table_name)
    return plan


def plan_export_downloads(
    responses: DataFrame, landed: LandedSource, out_dir: str, force: bool = False
) -> DataFrame:
    """Build a fetch plan by comparing the export files listed on the saved portal pages against ``landed``.

    Writes the files to fetch to ``exports_to_fetch`` and broken links to ``link_errors``.
    """
    manifest = checkpoint(build_file_manifest(responses))
    valid_links = manifest.filter(col("error").isNull()).dropna(
        subset=["site", "filename", "url"]
    )
    targets = valid_links.select(
        concat_ws("/", "site", *PERIOD_KEY, "filename").alias("target_path"), "url"
    ).distinct()
    plan, _ = run_concurrently(
        responses.sparkSession,
        lambda: _write_fetch_plan(
            plan_fetches(targets, landed, responses, force), out_dir, "exports_to_fetch"
        ),
        lambda: publish_table(
            manifest.filter(col("error").isNotNull()), out_dir, "link_errors"
        ),
    )
    return plan


def plan_summary_downloads(
    filer_ids: DataFrame,
    responses: DataFrame,
    landed: LandedSource,
    out_dir: str,
    force: bool = False,
    summary_url: str = SUMMARY_URL,
) -> DataFrame:
    """Build a fetch plan for the summary page of each ``filer_id``, and write pending pages to ``pages_to_fetch``."""
    targets = filer_ids.select(
        "filer_id",
        concat(lit(summary_url), url_encode("filer_id")).alias("url"),
        concat("filer_id", lit(".html")).alias("target_path"),
    )
    return _write_fetch_plan(
        plan_fetches(targets, landed, responses, force), out_dir, "pages_to_fetch"
    )
