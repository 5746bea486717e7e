"""RFC 4180 tokenising of single CSV lines with JVM regular expressions.

A line is well quoted when it is a comma-separated sequence of fields, each
either wrapped in double quotes (a doubled quote inside is a literal quote) or
free of quotes and commas.  The quantifiers are possessive, so long quoted
notes are matched in linear time without deep backtracking.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
WELL_QUOTED = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
_NEXT_FIELD = f",({_FIELD})"


def patterns_for(delimiter: str) -> tuple[str, str]:
    """The well-quoted line pattern and the next-field pattern for a delimiter."""
    d = re.escape(delimiter)
    field = f'"(?:[^"]++|"")*+"|[^{d}"]*+'
    return f"^(?:{field})(?:{d}(?:{field}))*+$", f"{d}({field})"

# A cost is an optional minus sign, digits, and optionally a dot and digits.
COST_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"

BOM = "﻿"


def header_names(header: Column | str) -> Column:
    """Column names of a header line: split on ',', leading BOM removed."""
    h = F.col(header) if isinstance(header, str) else header
    return F.split(F.regexp_replace(h, f"^{BOM}", ""), ",", -1)


def is_well_quoted(line: Column | str, delimiter: str = ",") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return ~c.contains('"') | c.rlike(WELL_QUOTED if delimiter == "," else patterns_for(delimiter)[0])


def raw_fields(line: Column | str, delimiter: str = ",") -> Column:
    """The fields of a well-quoted line, still quoted as written."""
    c = F.col(line) if isinstance(line, str) else line
    pattern = _NEXT_FIELD if delimiter == "," else patterns_for(delimiter)[1]
    quoted = F.regexp_extract_all(F.concat(F.lit(delimiter), c), F.lit(pattern), 1)
    return F.when(c.contains('"'), quoted).otherwise(F.split(c, re.escape(delimiter), -1))


def unquote(field: Column) -> Column:
    """Field value: quoted text unwrapped and unescaped, unquoted empty is NULL."""
    return (
        F.when(field.startswith('"'),
               F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"'))
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def field_values(line: Column | str, delimiter: str = ",") -> Column:
    """Unquoted field values of a well-quoted line as an array."""
    return F.transform(raw_fields(line, delimiter), unquote)
