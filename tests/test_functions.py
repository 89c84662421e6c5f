"""Edge cases and boundary values for column expressions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_size, col, lit

from tallyhouse.analytics.filers import redact_registrations
from tallyhouse.functions import dates, money, paths, text
from tallyhouse.functions.formats import has_format
from tallyhouse.functions.json import parse_json_records
from tallyhouse.functions.nested import drop_path, get_path, remap, set_path
from tests.support import collect_dicts, create_df, table


def assert_maps(spark, function, expected: dict) -> None:
    df = create_df(spark, "value", [(value,) for value in expected])
    assert dict(df.select("value", function(col("value"))).collect()) == expected


def assert_format(spark, rule: str, valid: list[str], invalid: list[str]) -> None:
    expected = {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid, False),
        None: None,
    }
    assert_maps(spark, lambda value: has_format(value, rule), expected)


def test_parse_money_requires_plain_decimal_after_stripping_symbols(spark):
    valid = {
        "$1,234.50": Decimal("1234.5"),
        "-$3.00": Decimal(-3),
        "007": Decimal(7),
        "9" * 16: Decimal("9" * 16),
    }
    invalid = [
        "",
        "pending",
        "1.234",
        "1e3",
        " 5",
        "5\n",
        "+5",
        "5.",
        ".5",
        "(5)",
        "9" * 17,
        None,
    ]
    assert_maps(spark, money.parse_money, valid | dict.fromkeys(invalid))


def test_row_amount_and_contribution_amount_differ_only_when_all_null(spark):
    contrib = table(
        spark,
        "contrib",
        "contamt1 contamt2 contamt3",
        (1, None, -3),
        (None, None, None),
    )
    sums = (
        contrib.orderBy("row_id")
        .select(money.row_amount("contrib"), money.contribution_amount())
        .collect()
    )
    assert sums == [(-2, -2), (None, 0)]


def test_valid_date_requires_eight_digit_calendar_date(spark):
    valid = {
        "20120229": date(2012, 2, 29),
        "19000101": date(1900, 1, 1),
        "20991231": date(2099, 12, 31),
    }
    invalid = [
        "19000229",
        "20130229",
        "20141301",
        "20140100",
        "18991231",
        "21000101",
        "2014011",
        "20140101\n",
        "1/2/2014",
    ]
    assert_maps(spark, dates.valid_date, valid | dict.fromkeys([*invalid, "", None]))


def test_weeks_start_on_monday(spark):
    monday = date(2013, 12, 30)
    assert_maps(
        spark,
        dates.week_start,
        {monday: monday, date(2014, 1, 5): monday, date(2014, 1, 6): date(2014, 1, 6)},
    )


def test_sorted_name_sorts_tokens_and_drops_initials_and_punctuation(spark):
    expected = {
        "Doe, Jane Q.": "DOE JANE",
        " jane  DOE ": "DOE JANE",
        "Émile Zoé": "ZOÉ ÉMILE",
        "A. B.": "",
        None: None,
    }
    assert_maps(spark, text.sorted_name, expected)


def test_path_helpers_derive_filing_type_stem_and_folders(spark):
    filing_types = {
        "s/2014/1/Contrib2.txt": "contrib",
        "Contrib_old.txt": "contrib_old",
        "a.b/DEBT": "debt",
        "notes.v2.txt": "notes",
    }
    assert_maps(spark, paths.filing_type, filing_types)
    assert_maps(spark, paths.file_stem, {"2014/0.1.json": "0.1", "a.b/c": "c"})
    assert_maps(
        spark,
        lambda path: paths.ancestor_folder_name(path, 2),
        {"s/2014/1/f": "2014", "1/f": None},
    )
    assert_maps(
        spark,
        lambda path: paths.rebase_folder(path, "z"),
        {"s/2014/1/f": "z/2014/1", "s/f": "z", "f": "z"},
    )


def test_json_records_must_be_a_complete_array_of_objects(spark):
    valid = {"[]": 0, ' [{"a": 1}, {"b": {"c": []}}]\n': 2}
    # Synthetic malformed documents.
    malformed = [
        "",
        "null",
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        "[{}, null]",
        "[{}, 1]",
        "[{'a': 1}]",
        "[{}][{}]",
        "[]}",
    ]
    assert_maps(
        spark,
        lambda body: array_size(parse_json_records(body, "struct<a: string>")),
        valid | dict.fromkeys(malformed),
    )


def test_uuid_formats(spark):
    # Synthetic identifiers.
    digits = "0123456789abcdefABCDEF0123456789"
    valid = [digits, f"{{{digits}}}", f"urn:uuid:{digits}", "-".join(digits)]
    assert_format(
        spark,
        "uuid_hex",
        valid,
        ["", digits[1:], f"{digits}0", f"{digits}\n", f"URN:{digits}", "g" * 32],
    )
    valid = ["0", str(2**128 - 1), "0" * 60 + "7"]
    assert_format(
        spark,
        "uuid_int",
        valid,
        ["", str(2**128), "1" + "0" * 39, "-1", "+1", "1e3", " 1", "1\n"],
    )


def test_url_formats(spark):
    # Synthetic URLs.
    valid = [
        "HTTPS://example.org:8080/x",
        "http://localhost",
        "http://999.1.1.1?q",
        "http://[::1]/",
        "http://a.example.\n",
    ]
    invalid = [
        "ftp://example.org",
        "http://example",
        "http://-a.example",
        "http://a.example/x y",
        "http://a.example?",
    ]
    long_urls = [f"http://{'a' * 63}.example", f"http://{'a.' * 50_000}example"]
    assert_format(
        spark,
        "url_http",
        valid + long_urls,
        [*invalid, f"http://{'a' * 64}.example", "http://é.example"],
    )
    assert_format(
        spark,
        "url_ftp",
        ["ftp://a.example", "ftps://a.example/"],
        ["http://a.example", "ftp://a.example\n\n"],
    )


def test_email_format(spark):
    # Synthetic email addresses.
    valid = [
        "a.b@example.org",
        "O'x+y@A.Example.",
        '"a\\ b"@example.org',
        "junk [10.0.0.255]",
        "a@example.org\n",
    ]
    invalid = [
        "a..b@example.org",
        ".a@example.org",
        '"a b"@example.org',
        "a@example",
        "a@[10.0.0.256]",
        " a@example.org",
        "",
    ]
    assert_format(spark, "email", valid, invalid)


def test_unknown_format_raises(spark):
    with pytest.raises(ValueError, match="url_gopher"):
        has_format(lit("x"), "url_gopher")


@pytest.fixture
def nested(spark):
    return create_df(
        spark, "id a", [(1, {"x": 1, "y": 2, "inner": {"only": 3}}), (2, None)]
    ).orderBy("id")


def test_remap_uses_last_mapping_per_target_and_keeps_rows_independent(nested):
    template = {"b": {"x": 0, "y": 0, "fixed": "kept"}}
    mappings = [
        ("a.x", "b.x"),
        ("a.x", "b.y"),
        ("a.y", "b.x"),
        ("a.missing.leaf", "b.new"),
    ]
    assert collect_dicts(remap(nested, mappings, template, keep=["id"])) == [
        {"id": 1, "b": {"x": 2, "y": 1, "fixed": "kept", "new": None}},
        {"id": 2, "b": {"x": None, "y": None, "fixed": "kept", "new": None}},
    ]
    assert template == {"b": {"x": 0, "y": 0, "fixed": "kept"}}


def test_target_path_with_missing_parent_raises(nested):
    with pytest.raises(ValueError, match="c.x"):
        remap(nested, [("a.x", "c.x")], {"b": {}})
    with pytest.raises(ValueError, match="a.z.x"):
        set_path(nested, "a.z.x", lit(1))


def test_setting_and_dropping_paths(nested):
    updated_df = set_path(nested, "a.z", get_path(nested, "a.inner.only"))
    pruned_df = drop_path(
        drop_path(drop_path(updated_df, "a.inner.only"), "a.x"), "a.missing"
    )
    assert collect_dicts(pruned_df) == [
        {"id": 1, "a": {"y": 2, "z": 3}},
        {"id": 2, "a": None},
    ]


def test_redaction_drops_phone_and_street_and_truncates_zip(spark):
    # Synthetic treasurer details.
    form = {
        "contact": {"phone": "5550000000"},
        "treasurer": {"address": {"street": "1 Elm St", "zipcode": "01234-5678"}},
    }
    populated, empty = collect_dicts(
        redact_registrations(table(spark, "registrations", "form", (form,), (None,)))
    )
    assert "phone" not in populated["form"]["contact"]
    assert populated["form"]["treasurer"]["address"] == {
        "city": None,
        "state": None,
        "zipcode": "01234",
    }
    assert empty["form"] is None
