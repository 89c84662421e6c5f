"""Page charset detection and handling of undecodable files. All test files are synthetic."""

from __future__ import annotations

import codecs
import json
import os
import pkgutil
from encodings import __path__ as codec_folders

import pytest

from tallyhouse.cli import main
from tallyhouse.functions.charsets import WEB_CODECS, page_codec, web_codec
from tallyhouse.sources.files import MAX_FILE_BYTES, read_files
from tallyhouse.sources.fragments import rejected_fragments
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.loose import UnpackedFragmentFolder
from tallyhouse.sources.quarantine import read_quarantine
from tests.support import to_multiset, rows, write_files
from tests.test_summaries import data_table, page, year_table

LEGACY_NAME = os.fsdecode("Zoé".encode("cp1252"))
REAL = "<meta charset=koi8-r>"
DECOY = '<meta charset="windows-1252">'
CHARSET_DECLARATIONS = {
    "": None,
    "<p>charset=koi8-r": None,
    "<metal charset=koi8-r>": None,
    '<meta name="description" content="charset=koi8-r">': None,
    "<meta data-charset=koi8-r>": None,
    f"<!-- never closed {REAL}": None,
    f"<!-- {DECOY} -->{REAL}": "koi8_r",
    f"<!-->{REAL}-->": "koi8_r",
    f"<SCRIPT>write('{DECOY}')</Script >{REAL}": "koi8_r",
    f"<title>{DECOY}</title><style>/*{DECOY}*/</style>{REAL}": "koi8_r",
    f"<a title='a > b {DECOY}'>{REAL}": "koi8_r",
    f"<?xml version='1.0'?><!DOCTYPE html>1 < 2{REAL}{DECOY}": "koi8_r",
    f"<meta charset=utf-7><meta charset=no-such>{REAL}": "koi8_r",
    f"<input value='{'x' * 5_000}'>{REAL}": "koi8_r",
    "<meta/charset = ' KOI8-R ' charset=utf-8>": "koi8_r",
    "<META CONTENT=\"text/html; Charset='koi8-r'\" HTTP-EQUIV=Content-Type>": "koi8_r",
    "<meta http-equiv='content-type' content='text/html;charset=koi8-r;x=y'/>": "koi8_r",
    "<meta charset=utf-16>": "utf_8",
    f"<plaintext></plaintext>{REAL}": None,
    "<?xml version='1.0' encoding = 'KOI8-R'?><meta charset=no-such>": "koi8_r",
    f'<?xml version="1.0" encoding="windows-1252"?>{REAL}': "koi8_r",
    '<?xml version="1.0" encoding="UTF-16"?>': "utf_8",
    '<?xml version="1.0" encoding="utf-7"?>': None,
    '<?xml version="1.0"?><a encoding="koi8-r">': None,
    '<p><?xml version="1.0" encoding="koi8-r"?>': None,
}
ENCODING_LABELS = {
    "utf_8": "UTF-8 utf8 unicode-1-1-utf-8 utf-16le unicode11utf8 x-unicode20utf8 ucs-2",
    "cp1252": "ISO-8859-1 latin1 us-ascii windows-1252 x-cp1252 ISO_8859-1:1987 iso88591 ansi_x3.4-1968 x-user-defined",
    "iso8859_15": "iso-8859-15 iso8859-15 l9 iso885915 csisolatin9",
    "iso8859_8": "hebrew iso-8859-8-i visual",
    "big5hkscs": "Big5 big5-hkscs x-x-big5",
    "cp932": "Shift_JIS x-sjis windows-31j",
    "gb18030": "GB2312 gbk x-gbk gb18030 gb_2312-80",
    "cp949": "euc-kr ks_c_5601-1987",
    "mac_cyrillic": "x-mac-cyrillic x-mac-ukrainian",
    None: "utf-7 utf-32 cp037 idna unicode_escape rot13 zlib undefined",
}


def test_page_codec_uses_only_valid_charset_declarations():
    assert {
        text: page_codec(text.encode()) for text in CHARSET_DECLARATIONS
    } == CHARSET_DECLARATIONS


def test_encoding_labels_resolve_to_web_codecs():
    for codec, labels in ENCODING_LABELS.items():
        assert set(map(web_codec, labels.split())) == {codec}, labels
    assert {
        web_codec(module.name) for module in pkgutil.iter_modules(codec_folders)
    } == {*WEB_CODECS, None}


def test_pages_are_decoded_by_bom_or_declaration_without_failing_job(spark, tmp_path):
    def make_page(value: str, head: str = "") -> str:
        return head + page(year_table("2013"), data_table("Cycle|Note", f"1|{value}"))

    valid = {
        "commented": make_page("é", f"<!-- {DECOY} --><meta charset=utf-8>").encode(),
        "marked": codecs.BOM_UTF8 + make_page("é", DECOY).encode(),
        "little": codecs.BOM_UTF16_LE + make_page("é", DECOY).encode("utf-16-le"),
        "big": codecs.BOM_UTF16_BE + make_page("é").encode("utf-16-be"),
        "xhtml": make_page("é", '<?xml version="1.0" encoding="macintosh"?>').encode(
            "mac-roman"
        ),
        "unmarked": make_page("é", '<?xml version="1.0" encoding="UTF-16"?>').encode(
            "utf-16-be"
        ),
        "seven": make_page("é +2AA-", "<meta charset=utf-7>").encode("cp1250"),
        "escapes": make_page("é \\ud800", "<meta charset=unicode_escape>").encode(
            "cp1250"
        ),
        "deep": make_page("<b>" * 50_000 + "é").encode("cp1250"),
        "entity": make_page(
            "é", f"<a href='&#{'9' * 5_000};'>&#{'9' * 5_000}; &#xD800;</a>"
        ).encode("cp1250"),
    }
    malformed = {"odd": valid["little"] + b"x", "lone": valid["big"] + b"\xd8\x00"}
    pages = write_files(
        tmp_path / "pages",
        {f"{name}.html": content for name, content in (valid | malformed).items()},
    )
    main(["extract", "summaries", pages, str(tmp_path), "--encoding", "cp1250"])
    assert rows(
        spark.read.parquet(f"{tmp_path}/extracted"), "file_path status non_ascii"
    ) == to_multiset(
        [(f"{name}.html", "loaded", "é") for name in valid]
        + [(f"{name}.html", "bad_encoding", "") for name in malformed]
    )
    quarantined = rows(read_quarantine(spark, str(tmp_path)), "file_path undecodable")
    assert quarantined == to_multiset(
        (f"{name}.html", content) for name, content in malformed.items()
    )


def test_oversized_pages_and_undecodable_paths_are_quarantined_unread(spark, tmp_path):
    names = [
        "sound",
        "Zo%E9 as typed",
        "huge",
        LEGACY_NAME,
        f"100%41 {LEGACY_NAME}/below",
    ]
    body = page(year_table("2013"), data_table("Cycle|Note", "1|x"))
    pages = write_files(tmp_path / "pages", {f"{name}.html": body for name in names})
    os.truncate(f"{pages}/huge.html", MAX_FILE_BYTES + 1)
    main(["extract", "summaries", pages, str(tmp_path)])
    loaded = spark.read.parquet(f"{tmp_path}/extracted").filter("status = 'loaded'")
    assert rows(loaded, "file_path") == to_multiset(
        zip(["sound.html", "Zo%E9 as typed.html"])
    )
    assert rows(
        read_quarantine(spark, str(tmp_path)), "file_path reason"
    ) == to_multiset(
        [
            ("huge.html", "oversized_file"),
            ("Zo%E9.html", "bad_name"),
            ("100%41 Zo%E9/below.html", "bad_name"),
        ]
    )


def test_undecodable_export_and_fragment_paths_are_rejected_regardless_of_size(
    spark, tmp_path
):
    inputs = {f"{site}/2014/1/debt.txt": "header\n001" for site in ("s", LEGACY_NAME)}
    delivery = LandingFolder(
        spark, write_files(tmp_path / "landing", inputs)
    ).delivery()
    assert rows(delivery.files, "file_path reason") == to_multiset(
        [("s/2014/1/debt.txt", None), ("Zo%E9/2014/1/debt.txt", "bad_name")]
    )
    arrays = {
        f"debt/2014/{size}/{LEGACY_NAME}.json": "[]".ljust(size) for size in (2, 99)
    }
    unpacked = UnpackedFragmentFolder(
        spark,
        write_files(tmp_path / "loose", arrays | {"debt/2014/1/a.json": "[]"}),
        split_above=50,
    )
    assert rows(rejected_fragments(unpacked.fragments()), "reason") == {
        ("bad_name",): 2
    }


def test_lone_surrogate_is_treated_as_undecodable(spark, tmp_path):
    files_df = read_files(
        spark,
        write_files(tmp_path, {"lone": "+2AA-", "sound": "+AOk-"}),
        encoding="utf-7",
    )
    assert rows(files_df, "body undecodable") == to_multiset(
        [("+2AA-", b"+2AA-"), ("é", None)]
    )


def test_data_dictionaries_are_decoded_or_quarantined(spark, tmp_path):
    text = "one\ntwo\nCafé\n----\nNAME VARCHAR\n".encode("cp1252")
    landing = write_files(
        tmp_path / "in",
        {"s/2014/1/readme.txt": text, "t/2014/1/readme.txt": text + b"\x81"},
    )
    main(["describe", "exports", landing, str(tmp_path), "--encoding", "cp1252"])
    (site,) = map(
        json.loads,
        "".join(
            path.read_text() for path in tmp_path.glob("catalog/part-*")
        ).splitlines(),
    )
    assert (site["site"], site["catalog"]["2014"]["1"][0]["title"]) == ("s", "Café")
    assert rows(read_quarantine(spark, str(tmp_path)), "reason undecodable") == {
        ("bad_encoding", text + b"\x81"): 1
    }
