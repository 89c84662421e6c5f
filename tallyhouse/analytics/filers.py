"""Filer analytics: current profiles, profile history and registration details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    equal_null,
    lit,
    size,
    struct,
)

from tallyhouse.functions.nested import drop_path, get_path, remap, set_path
from tallyhouse.functions.text import zip5
from tallyhouse.operators.ordered import lead, group_sum, lag, row_number, scan_groups
from tallyhouse.operators.relational import get_latest_rows, lookup_join
from tallyhouse.schemas import PERIOD_KEY
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.sources.code_lists import CODED_FIELDS, distinct_codes
from tallyhouse.views import attributed

# A change to any of these cover fields starts a new version of the filer's profile.
TRACKED_FIELDS = (
    "filername",
    "office",
    "district",
    "party",
    "address1",
    "city",
    "zipcode",
)

_CODE_NAME_COLUMNS = {
    "party": "party_name",
    "office": "office_name",
    "county": "county_name",
    "filertype": "filer_type_name",
}

# Contact card structure and defaults, followed by (source, target) path mappings from the registration form.
CONTACT_TEMPLATE = {
    "uuid": None,
    "reach": {"channel": "post", "email": "unknown", "link": None, "fax": None},
    "officer": {"name": None, "place": {"city": None, "zip": None}},
}
CONTACT_PATHS = (
    ("form.ids.uuid_hex", "uuid"),
    ("form.contact.email", "reach.email"),
    ("form.contact.web.ftp", "reach.link"),
    ("form.contact.web.homepage", "reach.link"),
    ("form.contact.fax", "reach.fax"),
    ("form.treasurer.name", "officer.name"),
    ("form.treasurer.address.city", "officer.place.city"),
    ("form.treasurer.address.zipcode", "officer.place.zip"),
)


def build_filer_directory(covers: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return one row per filer from its latest cover page, with its report count and codes resolved to names."""
    display_cols = ("filername", "district", "city")
    profiles = attributed(covers).select(
        "filerid",
        "row_id",
        *PERIOD_KEY,
        *display_cols,
        "terminate",
        *_CODE_NAME_COLUMNS,
    )
    # collect_set is safe here: its size is bounded by the number of reporting periods.
    report_count = (
        size(collect_set(struct(*PERIOD_KEY))).cast("bigint").alias("reports")
    )
    directory_df = get_latest_rows(profiles, ["filerid"], "row_id", report_count)
    codes = stage(distinct_codes(code_lists))
    for code_col, name_col in _CODE_NAME_COLUMNS.items():
        lookup_df = codes.filter(col("list_name") == CODED_FIELDS["filer"][code_col])
        directory_df = lookup_join(
            directory_df,
            lookup_df.select("code", "name").toDF(code_col, name_col),
            [code_col],
            "left",
        )
    return directory_df.select(
        "filerid",
        col("year").alias("last_year"),
        col("period").alias("last_period"),
        *display_cols,
        col("terminate").eqNullSafe("Y").alias("terminated"),
        "reports",
        *_CODE_NAME_COLUMNS.values(),
    )


def profile_history(covers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of filer profiles, with one version per run of covers with the same profile."""
    order_cols = ["landed_at", "row_id"]
    profiles = attributed(covers).select(
        "filerid", *order_cols, struct(*TRACKED_FIELDS).alias("profile")
    )
    with_previous = scan_groups(
        profiles,
        ["filerid"],
        order_cols,
        before=lag(col("profile")),
        position=row_number(),
        filed=group_sum(lit(1)),
    )
    version_starts = checkpoint(
        with_previous.filter(~equal_null("profile", "before")).drop("before")
    )
    next_start = lead(struct("position", "landed_at"))
    return scan_groups(
        version_starts,
        ["filerid"],
        ["position"],
        version=row_number(),
        next_start=next_start,
    ).select(
        "filerid",
        col("version").cast("int"),
        "profile.*",
        (coalesce("next_start.position", col("filed") + 1) - col("position")).alias(
            "covers"
        ),
        col("landed_at").alias("valid_from"),
        col("next_start.landed_at").alias("valid_to"),
    )


def build_contact_cards(registrations: DataFrame) -> DataFrame:
    """Map each registration form to the contact card schema."""
    return remap(registrations, CONTACT_PATHS, CONTACT_TEMPLATE, keep=["filerid"])


def redact_registrations(registrations: DataFrame) -> DataFrame:
    """Redact forms for publication: drop the phone and street, and truncate the treasurer's ZIP code to five digits."""
    zipcode_path = "form.treasurer.address.zipcode"
    with_zip5 = set_path(
        registrations, zipcode_path, zip5(get_path(registrations, zipcode_path))
    )
    return drop_path(
        drop_path(with_zip5, "form.contact.phone"), "form.treasurer.address.street"
    )
