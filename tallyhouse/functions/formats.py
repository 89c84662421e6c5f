"""Format validators for UUIDs, URLs and email addresses.

Repeated groups are possessive, so matching runs in linear time and cannot overflow the stack on long input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lpad, replace, right

_LABEL = r"(?!-)[a-z0-9-]{1,63}+(?<!-)"
_DOMAIN = rf"(?:{_LABEL}\.(?=[a-z0-9-]))++[a-z0-9-]{{2,}}+\.?"
_IPV4_HOST = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_IPV6_HOST = r"\[?[0-9a-f]*+:[0-9a-f:]++\]?"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
# The characters that RFC 5322 allows in an unquoted local part.
_ATOM = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]++"
_QUOTED = r'"(?:[\x01-\x7f&&[^\t\n\r "\\]]|\\[\x01-\x7f&&[^\n\r]])*+"'
# Allow one trailing newline, which is common in form input.
_END = r"\n?\z"

_MAX_UUID_INT = str(2**128 - 1)


def is_uuid_hex(text: Column) -> Column:
    """Check for 32 hexadecimal digits, with optional hyphens, enclosing braces and ``urn:uuid:`` prefix."""
    unprefixed = replace(replace(text, lit("urn:")), lit("uuid:"))
    return replace(btrim(unprefixed, lit("{}")), lit("-")).rlike(r"\A[0-9a-fA-F]{32}\z")


def is_uuid_int(text: Column) -> Column:
    """Check for a decimal integer below 2^128. It is compared as a string because it can overflow any numeric type."""
    width = len(_MAX_UUID_INT)
    padded = lpad(right(text, lit(width)), width, "0")
    return text.rlike(rf"\A0*[0-9]{{1,{width}}}\z") & (padded <= _MAX_UUID_INT)


def _is_url(text: Column, scheme: str) -> Column:
    host = "|".join((_DOMAIN, "localhost", _IPV4_HOST, _IPV6_HOST))
    return text.rlike(
        rf"(?i)\A{scheme}s?://(?:{host})(?::[0-9]++)?(?:/\S*+|\?\S++)?{_END}"
    )


def is_http_url(text: Column) -> Column:
    """Check for an ``http`` or ``https`` URL with a host, an optional port and an optional path or query."""
    return _is_url(text, "http")


def is_ftp_url(text: Column) -> Column:
    """Check for an ``ftp`` or ``ftps`` URL with a host, an optional port and an optional path or query."""
    return _is_url(text, "ftp")


def is_email(text: Column) -> Column:
    """Check for ``local@domain``, or any text that ends in an IPv4 address in square brackets."""
    is_mailbox = text.rlike(
        rf"(?i)\A(?:{_ATOM}(?:\.{_ATOM})*+|{_QUOTED})@{_DOMAIN}{_END}"
    )
    return is_mailbox | text.rlike(rf"\[{_OCTET}(?:\.{_OCTET}){{3}}\]{_END}")


FORMAT_RULES: dict[str, Callable[[Column], Column]] = {
    "uuid_hex": is_uuid_hex,
    "uuid_int": is_uuid_int,
    "url_http": is_http_url,
    "url_ftp": is_ftp_url,
    "email": is_email,
}


def has_format(text: Column, rule: str) -> Column:
    """Check text against the named format rule. An unknown rule raises ``ValueError`` instead of silently passing."""
    if rule not in FORMAT_RULES:
        raise ValueError(
            f"Unknown format rule {rule!r}; choose from {', '.join(FORMAT_RULES)}."
        )
    return FORMAT_RULES[rule](text)
