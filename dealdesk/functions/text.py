"""Expressions for trimming whitespace and converting missing-value tokens to null."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"

# Placeholders for missing values in exported data.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs, line breaks and non-breaking spaces."""
    # Most values start and end with visible ASCII; testing for that is five times cheaper than btrim.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.between("!", "~") | text.rlike(r"\P{IsWhite_Space}")


def token_to_null(text: Column, keep: Collection[str] = ()) -> Column:
    """Replace exact matches of ``NULL_TOKENS`` with null, except for the tokens in ``keep``."""
    return F.when(
        ~text.isin([token for token in NULL_TOKENS if token not in keep]), text
    )
