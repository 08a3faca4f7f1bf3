"""String expressions for ticker lists and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a decimal number with an optional sign and exponent.
DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Maximum chat message length, in code points.
MESSAGE_CHARS = 4000


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_and_drop_blanks(texts: Column) -> Column:
    """Strip every string in an array and drop those that end up empty."""
    return F.array_remove(F.transform(texts, strip), "")


def format_fixed(value: Column | str, decimals: int = 2) -> Column:
    """Format a number to ``decimals`` places without thousands separators, rounding its binary value half to even."""
    return F.call_function("format_number", value, F.lit(f"{0:.{decimals}f}"))


def split_into_messages(text: Column, max_chars: int = MESSAGE_CHARS) -> Column:
    """Pack whole lines greedily into stripped, non-empty messages.

    Line lengths include the trailing newline. Each match takes as many consecutive lines as fit in ``max_chars``.
    A single line that exceeds the limit becomes its own message and is not split.
    """
    pattern = f"(?s).{{0,{max_chars - 1}}}\n|[^\n]*+\n"
    return strip_and_drop_blanks(
        F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(pattern), 0)
    )
