"""Tests for distributed directory listing and file lookup on the executors."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PythonException

from tallyhouse.plans.download import plan_summary_downloads
from tallyhouse.sources import files, listing
from tallyhouse.sources.files import PAGES, find_files
from tallyhouse.sources.landing import LandingFolder
from tests.support import (
    to_multiset,
    get_final_plan,
    create_df,
    measured,
    rows,
    table,
    count_output_tasks,
    write_files,
)

BODIES = {
    "s/1/empty.txt": "",
    "s/1/100% a+b.txt": "é\r\nz",
    "top": "t",
    "_SUCCESS": "",
    "s/.hidden/a": "a",
}


def test_list_files_includes_empty_files_and_special_characters(
    spark, tmp_path, through_arrow
):
    listing_df = listing.list_files(spark, write_files(tmp_path / "a é", BODIES))
    assert rows(listing_df) == to_multiset(
        [("s/1/empty.txt", 0), ("s/1/100% a+b.txt", 5), ("top", 1)]
    )
    assert ("LocalTableScan" not in get_final_plan(listing_df)) == through_arrow
    assert listing.list_files(spark, str(tmp_path / "not yet")).isEmpty()


def test_list_files_includes_hidden_files_on_request_but_skips_broken_symlinks(
    spark, tmp_path
):
    (tmp_path / "link").symlink_to(tmp_path / "nowhere")
    assert rows(
        listing.list_files(spark, write_files(tmp_path, BODIES), hidden=True),
        "file_path",
    ) == to_multiset(zip(BODIES))


def test_find_files_includes_top_level_hidden_pages_but_skips_hidden_folders(
    spark, tmp_path
):
    pages = ["1.html", "_2.html", ".3.html", "more/4.html"]
    folder = write_files(
        tmp_path,
        dict.fromkeys([*pages, ".snapshot/1.html", "more/_5.html", "6.txt"], ""),
    )
    assert rows(find_files(spark, folder, PAGES), "file_path") == to_multiset(
        zip(pages)
    )


def test_period_folders_of_one_site_and_year_are_listed_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_PATHS_AT_ONCE", 7)
    monkeypatch.setattr(listing, "_FOLDERS_PER_TASK", 3)
    bodies = {
        f"site/2014/{period}/{name}.txt": "x" * period
        for period in range(30)
        for name in "ab"
    }
    with measured(spark) as stages:
        listing_df = listing.list_files(spark, write_files(tmp_path, bodies))
    assert stages[-1].tasks == 10
    assert rows(listing_df) == to_multiset(
        (path, len(body)) for path, body in bodies.items()
    )


def test_file_sizes_in_large_folder_are_fetched_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_PATHS_AT_ONCE", 10)
    bodies = {f"{number}.html": "x" * number for number in range(100)}
    with measured(spark) as stages:
        listing_df = listing.list_files(spark, write_files(tmp_path, bodies))
    assert stages[-1].tasks == 9
    assert rows(listing_df) == to_multiset(
        (path, len(body)) for path, body in bodies.items()
    )


def test_large_folder_listing_includes_subfolders_symlinks_and_non_utf8_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_PATHS_AT_ONCE", 1)
    for name in "ab":
        write_files(
            tmp_path,
            {
                f"{name} 100%41": "1",
                f"{name}/below": "22",
                name + os.fsdecode(b"\xe9"): "333",
            },
        )
        (tmp_path / f"{name}.link").symlink_to(tmp_path / name / "below")
        (tmp_path / f"{name}.broken").symlink_to(tmp_path / "nowhere")
    sizes = {" 100%41": 1, "/below": 2, "%E9": 3, ".link": 2}
    listing_df = listing.with_printable_paths(listing.list_files(spark, str(tmp_path)))
    assert rows(listing_df) == to_multiset(
        (name + suffix, size) for name in "ab" for suffix, size in sizes.items()
    )


def test_delivery_is_unchanged_when_file_count_exceeds_scan_limit(
    spark, tmp_path, monkeypatch
):
    # Synthetic files: one each of valid, empty, undecodable, truncated and with a non-UTF-8 name.
    bodies = {
        "filer.txt": "id\n1",
        "debt.txt": "",
        "debt2.txt": b"\xe9",
        "debt3.txt": '"',
    }
    bodies[os.fsdecode(b"debt.\xe9")] = "id\n2"
    landing = LandingFolder(spark, write_files(tmp_path / "in [1]", bodies))

    def collect_delivery() -> tuple:
        delivery = landing.delivery()
        return rows(delivery.files, "file_path reason body undecodable"), rows(
            delivery.records, "record"
        )

    file_statuses, records = collect_delivery()
    assert len(file_statuses) == len(bodies) and records == {("1",): 1}
    monkeypatch.setattr(files, "_FILES_PER_SCAN", len(bodies) - 1)
    monkeypatch.setattr("tallyhouse.sources.landing.read_contents", None)
    assert collect_delivery() == (file_statuses, records)
    assert rows(landing.filer_ids()) == to_multiset(zip(["id", "1"]))


@pytest.mark.parametrize("split_above", [50, None], ids=["shared", "whole"])
def test_file_modified_after_listing_raises_error_with_file_name(
    spark, tmp_path, monkeypatch, split_above
):
    monkeypatch.setattr(files, "_FILES_PER_SCAN", 0)
    delivery = LandingFolder(
        spark, write_files(tmp_path, {"debt.txt": "1\n" * 50}), split_above
    ).delivery()
    assert rows(delivery.records, "record") == {("1",): 49}
    for new_body in ("222\n" * 50, "3\n"):
        write_files(tmp_path, {"debt.txt": new_body})
        with pytest.raises(
            PythonException, match="debt.txt has changed since it was listed"
        ):
            delivery.records.collect()


def test_lookup_file_sizes_matches_only_exact_file_paths(
    spark, tmp_path, through_arrow
):
    folder = write_files(tmp_path / "in", BODIES)
    write_files(tmp_path, {"outside": "x"})
    unmatched_paths = [
        "TOP",
        "s/1",
        "top/below",
        "../outside",
        "./top",
        "s//1/empty.txt",
        "/top",
        "",
        None,
        "a\0b",
        "x" * 300,
    ]
    paths_df = create_df(
        spark,
        "file_path",
        zip(["top", "top", "s/1/empty.txt", "s/1/100% a+b.txt", *unmatched_paths]),
    )
    assert rows(listing.lookup_file_sizes(paths_df, folder)) == to_multiset(
        [("top", 1), ("s/1/empty.txt", 0), ("s/1/100% a+b.txt", 5)]
    )
    assert listing.lookup_file_sizes(paths_df, f"{tmp_path}/not yet").isEmpty()


def test_downloads_are_planned_without_listing_the_page_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "list_files", None)
    folder = write_files(
        tmp_path / "pages",
        {f"{number}.html": "x" * (number % 2) for number in range(200)},
    )
    filer_ids_df = create_df(spark, "filer_id", zip(map(str, range(100, 300))))
    plan_df = plan_summary_downloads(
        filer_ids_df, table(spark, "portal_responses"), folder, str(tmp_path)
    )
    assert rows(plan_df, "action") == {
        ("cached",): 50,
        ("fetch_changed",): 50,
        ("fetch_new",): 100,
    }
    assert (
        count_output_tasks(
            listing.lookup_file_sizes(
                plan_df.selectExpr("target_path AS file_path"), folder
            )
        )
        == 8
    )
