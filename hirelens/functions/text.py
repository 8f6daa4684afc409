"""Text standardisation expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (the set Python's str.isspace() accepts):
# ASCII controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break
# space, ogham space, the typographic spaces U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\u000b\f\r\u001c-\u001f \u0085\u00a0\u1680\u2000-\u200a"
    r"\u2028\u2029\u202f\u205f\u3000]"
)

# Whole values that mean "no value" in a cleaned text column (case-sensitive).
TEXT_MISSING_MARKERS = ["", "N/A", "NA"]

# Whole values that a CSV loader reads as missing (the common default list of
# spreadsheet and dataframe tools), besides the empty field.
CSV_MISSING_MARKERS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def clean_text(col: Column | str) -> Column:
    """Collapse every white-space run to one space, trim, and null the markers."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.trim(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))
    return F.when(collapsed.isin(*TEXT_MISSING_MARKERS), F.lit(None).cast("string")).otherwise(collapsed)


def is_missing_marker(col: Column | str) -> Column:
    """True when a raw value is null, empty or one of the CSV missing markers."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin("", *CSV_MISSING_MARKERS)


def normalise_name_expr(col: Column | str) -> Column:
    """Header normalisation as a column expression.

    Strip outer white space, lower-case, turn each run of characters other than
    letters, digits and ``_`` into one ``_``, then strip outer ``_``.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    underscored = F.regexp_replace(F.lower(stripped), r"[^\p{L}\p{N}_]+", "_")
    return F.regexp_replace(underscored, r"^_+|_+$", "")


_NON_WORD = re.compile(r"[^\w]+")


def normalise_name(name: str) -> str:
    """The same header normalisation for plain Python strings."""
    return _NON_WORD.sub("_", name.strip().lower()).strip("_")
