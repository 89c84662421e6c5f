"""Schemas for the filing tables and the other tables in a disclosure archive."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for money so that sums do not depend on the order in which partitions are aggregated.
MONEY = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)

# A reporting period is keyed by its two directory levels; a report is one filer's filing in a period.
PERIOD_KEY = ("year", "period")
REPORT_KEY = (*PERIOD_KEY, "filerid")

# The full-report periods of a year in calendar order. The last is the annual report.
FULL_REPORT_PERIODS = ("1", "2", "3", "4", "5", "6", "7")
ANNUAL_PERIOD = FULL_REPORT_PERIODS[-1]
# Maps each 24-hour notice period to the full report in which its contributions must be reported again.
NOTICE_PERIODS = {"10": "3", "11": "6", "12": "9"}

_LEADING_FIELDS = ("filerid", "eyear", "cycle")
_ADDRESS_FIELDS = ("address1", "address2", "city", "state", "zipcode")
_EMPLOYER_FIELDS = ("ename", "eaddress1", "eaddress2", "ecity", "estate", "ezipcode")
_CANDIDACY_FIELDS = ("filertype", "filername", "office", "district", "party")
_COVER_AMOUNT_FIELDS = ("beginning", "monetary", "inkind")
_CONTRIBUTION_SLOT_FIELDS = (
    "contdate1",
    "contamt1",
    "contdate2",
    "contamt2",
    "contdate3",
    "contamt3",
)

# The fields of each filing type, in the order of the bulk export. "ammend" is the export's own spelling.
FILING_FIELDS = {
    "filer": (
        *_LEADING_FIELDS,
        "ammend",
        "terminate",
        *_CANDIDACY_FIELDS,
        *_ADDRESS_FIELDS,
        "county",
        "phone",
        *_COVER_AMOUNT_FIELDS,
    ),
    "contrib": (
        *_LEADING_FIELDS,
        "section",
        "contributor",
        *_ADDRESS_FIELDS,
        "occupation",
        *_EMPLOYER_FIELDS,
        *_CONTRIBUTION_SLOT_FIELDS,
        "contdesc",
    ),
    "receipt": (
        *_LEADING_FIELDS,
        "recname",
        *_ADDRESS_FIELDS,
        "recdesc",
        "recdate",
        "recamt",
    ),
    "expense": (
        *_LEADING_FIELDS,
        "expname",
        *_ADDRESS_FIELDS,
        "expdate",
        "expamt",
        "expdesc",
    ),
    "debt": (
        *_LEADING_FIELDS,
        "dbtname",
        *_ADDRESS_FIELDS,
        "dbtdate",
        "dbtamt",
        "dbtdesc",
    ),
}
FILING_TYPES = tuple(FILING_FIELDS)

# Filing types required to roll up a period. Debts are disclosed but do not affect the cash balance.
REQUIRED_TYPES = ("contrib", "expense", "filer", "receipt")

# The (date, amount) field pairs of the itemised filing types.
DATE_AMOUNT_FIELDS = {
    "contrib": (
        ("contdate1", "contamt1"),
        ("contdate2", "contamt2"),
        ("contdate3", "contamt3"),
    ),
    "receipt": (("recdate", "recamt"),),
    "expense": (("expdate", "expamt"),),
    "debt": (("dbtdate", "dbtamt"),),
}
ITEMISED_TYPES = tuple(DATE_AMOUNT_FIELDS)

MONEY_FIELDS = {
    "filer": _COVER_AMOUNT_FIELDS,
    **{
        filing_type: tuple(amount for _, amount in pairs)
        for filing_type, pairs in DATE_AMOUNT_FIELDS.items()
    },
}

# Sections of the contribution schedule. IA and IB cover amounts above 50 and up to 250; IC and ID cover larger ones.
COMMITTEE_SECTIONS = ("IA", "IC")
INDIVIDUAL_SECTIONS = ("IB", "ID")
CASH_SECTIONS = ("IA", "IB", "IC", "ID")
IN_KIND_SECTIONS = ("IIF", "IIG")
ITEMISING_THRESHOLD = 50
DISCLOSURE_THRESHOLD = 250

HOME_STATE = "XH"
MAJOR_PARTIES = ("AMB", "SLT")


def record(*text: str, **typed_fields: DataType) -> StructType:
    """Build a schema with a string field for each name in ``text``, followed by ``typed_fields``."""
    types = {**dict.fromkeys(text, StringType()), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def field_types(filing_type: str) -> dict[str, DataType]:
    """Map each field of a filing type to its data type. IDs, ZIP codes and dates remain strings."""
    return {
        name: MONEY if name in MONEY_FIELDS[filing_type] else StringType()
        for name in FILING_FIELDS[filing_type]
    }


def _filing_table_schema(filing_type: str) -> StructType:
    string_type = StringType()
    return record(
        row_id=LongType(),
        year=string_type,
        period=string_type,
        **field_types(filing_type),
        landed_at=TimestampType(),
    )


# Schema for a directory of files stored as a table, one row per file.
FILES_SCHEMA = record("file_path", "body", landed_at=TimestampType())

TABLE_SCHEMAS = {
    "filer": _filing_table_schema("filer"),
    "contrib": _filing_table_schema("contrib").add("donor_label", StringType()),
    "receipt": _filing_table_schema("receipt"),
    "expense": _filing_table_schema("expense").add("purpose_label", StringType()),
    "debt": _filing_table_schema("debt"),
    "export_files": FILES_SCHEMA,
    "filing_fragments": FILES_SCHEMA,
    "summary_pages": FILES_SCHEMA,
    "summary_docs": FILES_SCHEMA,
    "portal_responses": record(
        "url", "kind", "site", remote_size=LongType(), body=StringType()
    ),
    "code_lists": record("list_name", "body"),
    "registrations": record(
        "filerid",
        form=record(
            ids=record("uuid_hex", "uuid_int"),
            contact=record("email", "phone", web=record("homepage", "ftp")),
            treasurer=record(
                "name", address=record("street", "city", "state", "zipcode")
            ),
        ),
    ),
}
