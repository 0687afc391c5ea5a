"""Text cleaning shared by every job.

A raw export value is *missing* when it is null or exactly one of the NA
tokens below (compared before any trimming).  Otherwise surrounding
whitespace is removed; a value that is empty after trimming is missing too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that legacy CSV exports use for "no value"; matched exactly, before trimming.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters stripped from both ends of a value: every Unicode White_Space
# character plus the information separators U+001C..U+001F.
EDGE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (no NA-token test, empty stays empty)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim a raw value; NA tokens, nulls and all-blank values become null."""
    c = _col(c)
    return F.nullif(strip_edges(F.when(~c.isin(*NA_TOKENS), c)), F.lit(""))
