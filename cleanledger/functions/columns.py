"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in raw exports: the common spreadsheet and
# pandas spellings plus the extra tokens used by hand-typed sheets.
MISSING_TOKENS = (
    "NA", "N/A", "NULL", "null", "None", "-", "?", "--",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "NaN", "n/a", "nan",
)

# The default missing-value spellings of common CSV readers (no blanks).
DEFAULT_READER_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Unicode white space: ASCII blanks, vertical tab, next-line and every
# separator character (no-break spaces included). Valid in Java and RE2.
WS = r"[\s\x{0B}\x{85}\p{Z}]"
BLANK_PATTERN = rf"^{WS}*$"
LEADING_TRAILING_WS = rf"^{WS}+|{WS}+$"
# White space other than a plain blank, as Java writes it.
OTHER_WS = r"[\s\x{0B}\x{85}\p{Z}&&[^ ]]"

# Plain decimal literal: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Decimal literal with an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Any float literal a CSV reader accepts: '1.', '.5', '1e3'.
LOOSE_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim every kind of Unicode white space from both ends."""
    return F.regexp_replace(col_of(c), LEADING_TRAILING_WS, "")


def is_blank(c: str | Column) -> Column:
    """True for empty or white-space-only text."""
    return col_of(c).rlike(BLANK_PATTERN)


def is_missing_text(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when a text cell is NULL, blank or exactly one of ``tokens``."""
    x = col_of(c)
    return x.isNull() | x.isin(*tokens) | x.rlike(BLANK_PATTERN)


def nullify_text(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    x = col_of(c)
    return F.when(is_missing_text(x, tokens), F.lit(None)).otherwise(x)


def round_half_away(c: str | Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Works on the binary value (x * 10^p, then round), the way most SQL
    engines and C's ``round`` do, so 1.005 becomes 1.0 and 0.125 becomes 0.13.
    From 2^52 on, a scaled double has no fraction left to round and stays as it is.
    """
    x = col_of(c).cast("double")
    scale = float(10 ** places)
    scaled = F.abs(x) * F.lit(scale)
    return F.when(scaled < float(2 ** 52), F.signum(x) * F.floor(scaled + F.lit(0.5)) / F.lit(scale)).otherwise(x)


def line_value(price: str | Column = "unit_price", qty: str | Column = "quantity",
               disc: str | Column = "discount") -> Column:
    """Net value of a line: price x quantity x (1 - discount); NULL if any is NULL."""
    return col_of(price) * col_of(qty).cast("double") * (F.lit(1.0) - col_of(disc))


def title_case(c: str | Column) -> Column:
    """Title-case where every maximal run of letters restarts: "o'neil" -> "O'Neil"."""
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def normalize_spaces(c: str | Column) -> Column:
    """Strip the ends and collapse each inner white-space run to one space.

    Most texts are in order already, which costs far less to find out than to rewrite them.
    """
    x = col_of(c)
    untidy = x.startswith(" ") | x.endswith(" ") | x.contains("  ") | x.rlike(OTHER_WS)
    return F.when(untidy, F.regexp_replace(strip_ws(x), rf"{WS}+", " ")).otherwise(x)


def parse_date(c: str | Column, formats: Iterable[str]) -> Column:
    """First pattern that yields a real calendar date wins; else NULL."""
    x = strip_ws(c)
    tries = [F.to_date(F.try_to_timestamp(x, F.lit(fmt))) for fmt in formats]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def null_safe(pred: Column) -> Column:
    """A comparison with a missing operand counts as false."""
    return F.coalesce(pred, F.lit(False))


def count_if(pred: Column) -> Column:
    return F.count_if(null_safe(pred))


def lpad_short(c: str | Column, width: int, pad: str = "0") -> Column:
    """Left-pad values shorter than ``width``; longer values are never cut."""
    x = col_of(c)
    return F.when(F.length(x) < width, F.lpad(x, width, pad)).otherwise(x)


def text_number(c: str | Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Trimmed text read as a double when it matches ``pattern``, else NULL."""
    x = strip_ws(c)
    return F.when(x.rlike(pattern), x.try_cast("double"))
