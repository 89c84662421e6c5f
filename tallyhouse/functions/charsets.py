"""Browser-style character encoding detection from the raw bytes of a saved web page.

A byte order mark (BOM) takes precedence, followed by the first ``meta`` element that declares a web encoding. Text
resembling a ``meta`` element inside a comment, a script or another attribute's value is ignored. The fallback is an
XML declaration at the very start of the content, as found in XHTML pages.
"""

from __future__ import annotations

import codecs
import re
import sys
from encodings.aliases import aliases

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each BOM to a codec that strips it when decoding.
_BOM_CODECS = {
    codecs.BOM_UTF8: "utf_8_sig",
    codecs.BOM_UTF16_LE: "utf_16",
    codecs.BOM_UTF16_BE: "utf_16",
}
# Without a BOM, UTF-16 can only be detected from the first bytes of an XML declaration.
_UTF16_XML_PREFIXES = {
    "<?x".encode(codec): codec for codec in ("utf_16_le", "utf_16_be")
}

# Python codecs for the encodings in the WHATWG Encoding Standard.
WEB_CODECS = frozenset(
    [
        *("utf_8", "cp866", "cp874", "koi8_r", "koi8_u", "mac_roman", "mac_cyrillic"),
        *(f"iso8859_{part}" for part in (2, 3, 4, 5, 6, 7, 8, 10, 13, 14, 15, 16)),
        *(f"cp{page}" for page in range(1250, 1259)),
        *("gb18030", "big5hkscs", "euc_jp", "iso2022_jp", "cp932", "cp949"),
    ]
)

# Labels that Python does not recognise, or that map to a different codec on the web (usually a superset).
# A declaration that is readable as ASCII cannot be UTF-16 encoded, so UTF-16 labels map to UTF-8.
_WEB_CODEC_LABELS = {
    "utf_8": (
        "unicode-1-1-utf-8 unicode20utf8 utf-16 utf-16le utf-16be unicode unicodefeff unicodefffe csunicode ucs-2"
        " iso-10646-ucs-2"
    ),
    "iso8859_6": "iso-8859-6-e iso-8859-6-i csiso88596e csiso88596i",
    "iso8859_7": "sun_eu_greek",
    "iso8859_8": "iso-8859-8-e iso-8859-8-i csiso88598e csiso88598i logical visual",
    "iso8859_15": "csisolatin9",
    "koi8_r": "koi koi8",
    "koi8_u": "koi8-ru",
    "mac_roman": "mac csmacintosh",
    "mac_cyrillic": "mac-ukrainian",
    "cp874": "iso-8859-11 tis-620 windows-874 dos-874",
    "cp1252": "ascii latin1 user-defined",
    "cp1254": "iso-8859-9",
    "gb18030": "gb2312 csgb2312 gbk",
    "big5hkscs": "big5 cn-big5",
    "euc_jp": "cseucpkdfmtjapanese",
    "cp932": "shift_jis windows-31j",
    "cp949": "euc-kr cseuckr csksc56011987 ks_c_5601-1989 iso-ir-149 windows-949",
}


def _normalise_label(label: str) -> str:
    """Lowercase a label and strip punctuation and the unregistered ``x-`` prefix, since these vary between pages."""
    return re.sub(r"\A\s*(?:x[-_])+|[^a-z0-9]", "", label.lower())


_ALIASES = {
    _normalise_label(alias): _normalise_label(codec) for alias, codec in aliases.items()
}
_CODECS = {
    _normalise_label(name): codec
    for codec in WEB_CODECS
    for name in (codec, *_WEB_CODEC_LABELS.get(codec, "").split())
}

# Matches a comment, a raw text element, or any other tag, capturing that tag's name and attributes.
_MARKUP = re.compile(
    rb"""<(?: !(?=--).*?(?:-->|\Z)
            | (?P<raw>script|style|title|textarea|xmp|iframe|noembed|noframes)[\s/>].*?(?:</(?P=raw)[\s/>]|\Z)
            | plaintext[\s/>].*
            | (?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)
            | [!?/][^>]*+ )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_VALUE_TEMPLATE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s{}]*))"""
_ATTRIBUTE = re.compile(rf"([^\s/=]+)(?:{_VALUE_TEMPLATE.format('')})?", re.ASCII)
_CONTENT_TYPE_CHARSET = re.compile(f"charset{_VALUE_TEMPLATE.format(';')}", re.ASCII)
_XML_DECLARATION = re.compile(
    rb"""<\?xml[^>]*?encoding\s*+=\s*+(["'])(?P<label>[^\s"'>]*+)\1"""
)


def web_codec(label: str) -> str | None:
    """Return the codec for a charset label, or None if it is unknown or not a web encoding (e.g. UTF-7)."""
    name = _normalise_label(label)
    return _CODECS.get(_ALIASES.get(name, name))


def page_codec(content: bytes) -> str | None:
    """Return the codec for a page's declared encoding, or None if it declares no web encoding."""
    for prefix, codec in (_BOM_CODECS | _UTF16_XML_PREFIXES).items():
        if content.startswith(prefix):
            return codec
    last_charset_offset = content.lower().rfind(b"charset")
    for markup in _MARKUP.finditer(content):
        if markup.start() > last_charset_offset:
            break
        if (markup["tag"] or b"").lower() == b"meta" and (
            codec := web_codec(_parse_meta_charset(markup["attributes"]))
        ):
            return codec
    declaration = _XML_DECLARATION.match(content)
    return web_codec(declaration["label"].decode("latin-1")) if declaration else None


def _parse_meta_charset(attributes: bytes) -> str:
    """Extract the charset label from a ``meta`` element's attributes, using the first value of a duplicate attribute."""
    matches = reversed(_ATTRIBUTE.findall(attributes.lower().decode("latin-1")))
    values = {name: "".join(value) for name, *value in matches}
    if "charset" in values:
        return values["charset"]
    charset_match = values.get(
        "http-equiv"
    ) == "content-type" and _CONTENT_TYPE_CHARSET.search(values.get("content", ""))
    return "".join(charset_match.groups("")) if charset_match else ""
