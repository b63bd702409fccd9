"""URL handling for UTM attribution and landing pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First capture of the campaign parameter: case-sensitive, unanchored, ending
# at '&', '#' or '$'.
UTM_CAMPAIGN_PATTERN = r"utm_campaign=([^&#$]+)"

# A '%' that does not start a two-digit hex escape; it is kept as a literal.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_url_decode(url) -> Column:
    """Percent-decode a whole string, keeping '+' and stray '%' as they are.

    ``%hh`` escapes (hex in either case) become bytes and the bytes are read
    as UTF-8, invalid sequences becoming U+FFFD. Spark's ``url_decode`` would
    turn '+' into a blank and reject a stray '%', so both are escaped first.
    """
    escaped = F.regexp_replace(F.regexp_replace(_col(url), _STRAY_PERCENT, "%25"), r"\+", "%2B")
    return F.url_decode(escaped)


def utm_capture(url, decode: bool = True) -> Column:
    """The raw first capture of ``utm_campaign=...`` (decoded or not); NULL if none."""
    text = lenient_url_decode(url) if decode else _col(url)
    return F.nullif(F.regexp_extract(text, UTM_CAMPAIGN_PATTERN, 1), F.lit(""))


def utm_campaign(url, decode: bool = True) -> Column:
    """Normalised UTM campaign of a query string.

    Decode (optionally), take the first capture, lower-case it. NULL for NULL
    input, no match, or the placeholder text ``nan``.
    """
    return F.nullif(F.lower(utm_capture(url, decode)), F.lit("nan"))


def page_path(page_location) -> Column:
    """Path of a page URL, without scheme, host, query string and fragment.

    '/' for a site's front page; NULL when the URL is NULL or empty.
    """
    p = _col(page_location)
    path = F.regexp_replace(F.regexp_replace(p, r"(?s)[?#].*$", ""), r"^[A-Za-z]+://[^/]*", "")
    return F.when(p != "", F.when(path == "", F.lit("/")).otherwise(path))


def landing_page(page_location) -> Column:
    """Last path segment of a page URL, query string kept.

    NULL when the URL is NULL, ends with ``.html`` (a content page rather than
    a landing path) or ends with '/'.
    """
    p = _col(page_location)
    tail = F.nullif(F.substring_index(p, "/", -1), F.lit(""))
    return F.when(p.isNull() | p.endswith(".html"), F.lit(None).cast("string")).otherwise(tail)
