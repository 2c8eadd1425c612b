"""String expressions: non-ASCII removal and CSV field splitting.

All are built-in column expressions, so they run inside whole-stage codegen
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"

# One CSV field followed by its separator: a double-quoted field (a doubled
# quote inside stands for one quote) or an unquoted run without commas.
# The possessive quantifiers keep the match from recursing, whatever the length.
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'


def _ascii_only(c: Column) -> Column:
    """True when every character is ASCII: UTF-8 bytes equal characters."""
    return F.octet_length(c) == F.length(c)


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every non-ASCII character; nothing is trimmed or case-folded.

    Text that is already ASCII (nearly all of it) skips the regex.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(_ascii_only(c), c).otherwise(F.regexp_replace(c, NON_ASCII, ""))


def has_non_ascii(c: Column | str) -> Column:
    return ~_ascii_only(F.col(c) if isinstance(c, str) else c)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV record into an array of field texts.

    Quoted fields lose their quotes and doubled quotes become one quote;
    an empty field is the empty string. The field count is ``size()``.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, 2, F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)
