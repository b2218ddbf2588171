"""Column expressions used inside the extraction, load and report jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instants as the API writes them, e.g. 2024-01-02T03:04:05Z.
API_INSTANT = "yyyy-MM-dd'T'HH:mm:ssX"
# Instants as staged CSV rows hold them, always UTC, e.g. 2024-01-02 03:04:05.
STAGED_INSTANT = "yyyy-MM-dd HH:mm:ss"
STAGED_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A commit sha: 40 hexadecimal digits.
SHA_SHAPE = r"^[0-9a-fA-F]{40}\z"
# A decimal integer as staged text.
INTEGER_SHAPE = r"^[+-]?\d+$"
# The marker staged CSV files use for NULL.
STAGED_NULL = "\\N"
# Items per page the paged endpoints return when a page is full.
PAGE_SIZE = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space, newlines and tabs included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_api_instant(c) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC instant; NULL if it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(API_INSTANT))


def parse_staged_instant(c) -> Column:
    """Parse staged ``yyyy-MM-dd HH:mm:ss`` text (trimmed) as UTC; NULL if malformed or impossible."""
    text = strip_space(c)
    return F.when(
        text.rlike(STAGED_INSTANT_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(STAGED_INSTANT + "X")),
    )


def login_key(c) -> Column:
    """Case- and space-insensitive key of a login or seed."""
    return F.lower(strip_space(c))


def license_key_of(license_struct) -> Column:
    """The license key of a repository payload; NULL for no license or the key ``other``."""
    return F.nullif(_col(license_struct).getField("key"), F.lit("other"))


def day_of(c) -> Column:
    """The UTC calendar day of an instant (the session zone is UTC)."""
    return F.to_date(_col(c))


def url_path(url) -> Column:
    """The path of an absolute or relative URL, without query or fragment."""
    url = _col(url)
    return F.when(
        url.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"),
        F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1),
    ).otherwise(F.regexp_extract(url, r"^([^?#]*)", 1))


def url_base(url) -> Column:
    """A URL without its query string or fragment: the parent of a set of pages."""
    return F.regexp_extract(_col(url), r"^([^?#]*)", 1)


def is_json_array(body) -> Column:
    """True when the text is a well-formed JSON array."""
    return F.json_array_length(_col(body)).isNotNull()


def is_json_object(body) -> Column:
    """True when the text is a well-formed JSON object."""
    return F.json_object_keys(_col(body)).isNotNull()


def staged_text(c) -> Column:
    """Staged CSV text with the NULL marker turned into NULL."""
    return F.nullif(_col(c), F.lit(STAGED_NULL))


def key_text(c, data_type) -> Column:
    """A key value as text: instants as ``yyyy-MM-dd HH:mm:ss``, others cast."""
    if data_type in ("timestamp", "timestamp_ntz"):
        return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
    return _col(c).cast("string")
