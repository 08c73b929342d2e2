"""Column functions for listing records, fingerprints and message bytes.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A listing record: five non-empty double-quoted fields joined by commas. The
# match is unanchored and lazy; '.' stops at \n, \r, U+0085, U+2028 and U+2029.
LISTING_PATTERN = r'"(.+?)","(.+?)","(.+?)","(.+?)","(.+?)"'

LISTING_FIELDS = ("JobTitle", "Company", "Location", "Url", "FingerPrint")

# The site origin that relative job links are appended to.
SITE_ORIGIN = "https://jobs.example.test"

# A one-word badge that some titles carry in front of their text.
TITLE_BADGE_PATTERN = "^new"


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8, or null when they are null or not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_invalid_utf8(raw: Column) -> Column:
    """True when non-null bytes are not valid UTF-8."""
    return raw.isNotNull() & ~F.is_valid_utf8(raw.cast("string"))


def parse_listing_fields(text: Column) -> list[Column]:
    """The five listing fields of a record line, each aliased by name.

    A line without a match gives five empty strings; a null line five nulls.
    """
    return [F.regexp_extract(text, LISTING_PATTERN, i + 1).alias(name)
            for i, name in enumerate(LISTING_FIELDS)]


def has_listing_record(text: Column) -> Column:
    return text.rlike(LISTING_PATTERN)


def rejection_reason(raw: Column) -> Column:
    """Why ingest rejects a message value, or null when it is accepted."""
    text = raw.cast("string")
    return (F.when(raw.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
            .when(~has_listing_record(text), F.lit("no_record")))


def strip_title_badge(raw_title: Column) -> Column:
    """Removes one leading lower-case 'new', with no trimming or word boundary."""
    return F.regexp_replace(raw_title, TITLE_BADGE_PATTERN, "")


def absolute_link(href: Column, origin: str = SITE_ORIGIN) -> Column:
    """The site origin prepended to a link by plain concatenation."""
    return F.concat(F.lit(origin), href)


def listing_fingerprint(title: Column, company: Column, location: Column, url: Column) -> Column:
    """Lower-case SHA-256 hex of the four fields' UTF-8 bytes, with no separator."""
    return F.sha2(F.concat(title, company, location, url), 256)


def posting_fingerprint(posting: Column) -> Column:
    return F.sha2(posting, 256)


def encode_listing_record(title: Column, company: Column, location: Column, url: Column,
                          fingerprint: Column) -> Column:
    """A listing-file line: each field in double quotes, joined by commas, nothing escaped."""
    return F.concat(F.lit('"'), title, F.lit('","'), company, F.lit('","'), location,
                    F.lit('","'), url, F.lit('","'), fingerprint, F.lit('"'))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
