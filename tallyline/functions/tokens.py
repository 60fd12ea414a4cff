"""Whitespace tokens as the word count defines them.

A token is a maximal run of characters other than space (U+0020), tab, line
feed, carriage return and form feed (U+000C).  Every other character belongs
to tokens, including vertical tab, no-break space and ideographic space.  Case,
punctuation and Unicode form are kept; no empty token is produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five delimiter characters: space, tab, line feed, carriage return, form feed.
DELIMITERS = " \t\n\r\f"

# Java regular expression for one token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in left-to-right order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
