"""Name trimming, money rounding, hashed keys and report formatting."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode "space separator" (general category Zs): U+0020, the no-break
# space, the ideographic space and the other typographic spaces.  Tabs and line
# breaks are control characters, not separators, so names keep them.
SPACE_SEPARATORS = "".join(
    chr(code) for code in range(sys.maxunicode + 1) if unicodedata.category(chr(code)) == "Zs"
)

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
RAW_COST = "decimal(30,15)"

# Separator and NULL marker of the multi-column surrogate key: parts are cast
# to text, a NULL part becomes the marker, and the parts are joined by '-'.
KEY_SEPARATOR = "-"
KEY_NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# How timestamps are written when they are part of a hashed key (UTC).
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def trim_spaces(col: Column | str) -> Column:
    """Strip space separators from both ends; inner spaces and tabs stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(SPACE_SEPARATORS))


def round_cents(col: Column | str) -> Column:
    """Round an exact decimal to cents, half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(MONEY)


def hashed_key(*cols: Column | str) -> Column:
    """Deterministic id: MD5 hex of the parts as text joined by '-'.

    A single non-null text part hashes to the MD5 of its UTF-8 bytes.
    """
    parts = []
    for col in cols:
        c = F.col(col) if isinstance(col, str) else col
        parts.append(F.coalesce(c.cast("string"), F.lit(KEY_NULL_MARKER)))
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def packed_key(col: Column | str) -> Column:
    """A hashed id as its 16 bytes, half as long on its way between tasks."""
    return F.unhex(col)


def key_text(col: Column | str) -> Column:
    """The hashed id that :func:`packed_key` packed."""
    return F.lower(F.hex(col))


def key_timestamp(col: Column | str) -> Column:
    """A timestamp as text for a hashed key (session time zone, UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, KEY_TIMESTAMP_FORMAT)


def money_text(col: Column | str, prefix: str = "$") -> Column:
    """Money as report text: the prefix, then the amount with two decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), c.cast(MONEY_SUM).cast("string"))


def hour_after(col: Column | str) -> Column:
    """The start of the next hour: the batch time of the hourly run."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("hour", c) + F.expr("INTERVAL 1 HOUR")


def business_day(filename: Column | str) -> Column:
    """The date in a file's name: its first eight digits between underscores, null if they are no date."""
    digits = F.regexp_extract(filename, "_([0-9]{8})_", 1)
    return F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")).cast("date")
