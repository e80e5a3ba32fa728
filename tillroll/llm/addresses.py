"""Column expressions that extract URL components. Each returns null if the component is missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BEFORE_HOST = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#@]*@)?+"

# Second-level labels that form public suffixes under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")


def host(url: Column) -> Column:
    """Extract the lowercase hostname, without user info, port or a leading `www.`."""
    return _extract_first_match(
        F.lower(url), _BEFORE_HOST + r"(?:www\.)?([^/?#:\s]*[^/?#:\s.])"
    )


def domain(url: Column) -> Column:
    """Extract the host's registered domain."""
    return _extract_first_match(
        host(url),
        rf"(?:^|\.)([^.]+\.(?:{'|'.join(_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[^.]+(?:\.[^.]+)?)$",
    )


def suffix(url: Column) -> Column:
    """Extract the host's top-level domain."""
    return _extract_first_match(host(url), r"\.([a-z][a-z0-9-]*)$")


def section(url: Column) -> Column:
    """Extract the first directory of the URL path."""
    return _extract_first_match(url, _BEFORE_HOST + r"[^/?#]*/([^/?#]+)/")


def _extract_first_match(text: Column, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
