"""Column functions for cleaning and reading the text of extracted values.

Every function maps Column -> Column and is applied to whole tables.  All of
them are built-in JVM expressions except Unicode NFC normalisation, which Spark
lacks; it runs as a vectorised Arrow UDF that skips pure-ASCII batches.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Outer whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C-U+001F.
STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# A run of C0 controls, spaces, DEL and C1 controls; replaced by one space.
CONTROL_RUN = r"[\x00-\x20\x7f-\x9f]+"
# C0 controls and DEL, deleted from URLs.
URL_CONTROL = r"[\x00-\x1f\x7f]"
# Separators of a free-text list field such as genres.
LIST_SEP = r"[,/|]"
# Video resolution tokens, leftmost whole word; the K may be either case.
RESOLUTION = r"(?U)\b(4[Kk]|2160p|1080p|720p|480p|360p|240p)\b"
# A file size: digits, optional decimals, optional space, then KB, MB or GB.
SIZE = r"(?iU)(\d+(?:\.\d+)?\s*(?:MB|GB|KB))"
# Line breaks as Python's str.splitlines() recognises them.
LINE_BREAK = "\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"


def _nfc_values(values: pa.Array) -> pa.Array:
    if len(values) == 0:
        return values
    # A string is pure ASCII exactly when its character and byte lengths agree.
    if pc.all(pc.fill_null(pc.equal(pc.utf8_length(values), pc.binary_length(values)), True)).as_py():
        return values
    return pa.array(
        [None if v is None else unicodedata.normalize("NFC", v) for v in values.to_pylist()],
        type=pa.string(),
    )


@F.arrow_udf(T.StringType())
def _nfc(values: pa.Array) -> pa.Array:
    return _nfc_values(values.cast(pa.string()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _nfc_array(values: pa.Array) -> pa.Array:
    if len(values) == 0:
        return values
    flat = values.flatten()
    normalized = _nfc_values(flat.cast(pa.string()))
    if normalized is flat:
        return values
    return pa.ListArray.from_arrays(values.offsets, normalized, mask=values.is_null())


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column (NULL stays NULL)."""
    return _nfc(F.col(c) if isinstance(c, str) else c)


def nfc_array(c: Column | str) -> Column:
    """NFC form of every item of an array<string> column."""
    return _nfc_array(F.col(c) if isinstance(c, str) else c)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer Unicode whitespace (Python str.strip semantics)."""
    return F.regexp_replace(_col(c), STRIP, "")


def clean_spaces(c: Column | str) -> Column:
    """The regex half of clean_text: controls to one space, collapse, strip.

    Usable inside array lambdas, where a Python UDF cannot run; callers feed it
    text that is already NFC.
    """
    return strip(F.regexp_replace(F.coalesce(_col(c).cast("string"), F.lit("")), CONTROL_RUN, " "))


def clean_text(c: Column | str) -> Column:
    """Single-line normalized text: NULL to '', NFC, controls and space runs to
    one space, outer whitespace removed.  Quotes, entities and inner NBSP stay."""
    return clean_spaces(nfc(F.coalesce(_col(c).cast("string"), F.lit(""))))


def clean_url(c: Column | str) -> Column:
    """NULL to '', C0 controls and DEL deleted, outer whitespace removed.  No NFC."""
    return strip(F.regexp_replace(F.coalesce(_col(c).cast("string"), F.lit("")), URL_CONTROL, ""))


def url_slug(c: Column | str) -> Column:
    """Record id of a page URL: drop trailing '/', keep the last path segment and
    drop a final lower-case '.html' or '.htm' (which may precede one final
    newline).  Host, query and fragment are not special.  NULL stays NULL."""
    last = F.substring_index(F.regexp_replace(_col(c), r"/+\z", ""), "/", -1)
    return F.regexp_replace(last, r"(?d)\.html?$", "")


def absolute_url(c: Column | str, base: str) -> Column:
    """'' for NULL or empty; '//x' gains 'https:'; '/x' gains the base URL;
    anything else (absolute or relative) is unchanged."""
    v = F.coalesce(_col(c), F.lit(""))
    return (
        F.when(v.startswith("http"), v)
        .when(v.startswith("//"), F.concat(F.lit("https:"), v))
        .when(v.startswith("/"), F.concat(F.lit(base), v))
        .otherwise(v)
    )


def split_list(c: Column | str) -> Column:
    """Split a free-text list on ',', '/' and '|', drop blank pieces and clean
    each remaining one.  Duplicates and case stay; NULL gives []."""
    pieces = F.split(nfc(F.coalesce(_col(c), F.lit(""))), LIST_SEP)
    kept = F.filter(pieces, lambda p: strip(p) != "")
    return F.transform(kept, clean_spaces)


def pipe_join(c: Column | str) -> Column:
    """Flat form of a list: drop NULL and '' items, clean the rest, join with
    '|' without escaping.  A whitespace-only item leaves an empty slot."""
    items = F.filter(F.coalesce(_col(c), F.array().cast("array<string>")),
                     lambda x: x.isNotNull() & (x != ""))
    return F.array_join(F.transform(nfc_array(items), clean_spaces), "|")


def pipe_to_array(c: Column | str) -> Column:
    """Loader form of a flat list: split on '|', strip each piece, drop blanks.
    NULL or blank text gives [] (never NULL); commas do not split."""
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), r"\|"), strip)
    return F.filter(pieces, lambda p: p != "")


def label_resolution(c: Column | str) -> Column:
    """First whole-word resolution token of a link label, or ''."""
    return F.coalesce(F.regexp_extract(_col(c), RESOLUTION, 1), F.lit(""))


def label_size(c: Column | str) -> Column:
    """First '<number> KB|MB|GB' of a link label with ASCII spaces removed, or ''."""
    return F.coalesce(F.replace(F.regexp_extract(_col(c), SIZE, 1), F.lit(" "), F.lit("")), F.lit(""))


def safe_int(c: Column | str) -> Column:
    """Integer written by the text after removing outer whitespace: optional
    sign and ASCII digits, within the 32-bit range; anything else is NULL."""
    s = strip(_col(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


# ISO-8601 date-time: date, 'T' or space, time with optional seconds and
# fraction, optional 'Z' or numeric offset.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)


def parse_iso_timestamp(c: Column | str) -> Column:
    """Instant written as ISO-8601 text; no offset means UTC, whatever the
    session's time zone; '', NULL or unparsable text gives NULL."""
    s = _col(c)
    full = F.regexp_replace(s, r"^(.{16})(?!:)", "$1:00")  # seconds may be missing
    zoned = F.when(full.rlike(r"^.{19}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(s.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def iso_timestamp(c: Column | str) -> Column:
    """Render an instant as 'yyyy-MM-ddTHH:mm:ss.ffffff+00:00' in UTC."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
