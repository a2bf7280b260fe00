"""Column expressions for splitting text into tokens.

A token is a piece of the text split on the single space character U+0020.
Nothing else separates tokens: tabs, carriage returns, punctuation and case
stay inside them, and repeated, leading or trailing spaces give empty-string
tokens.  An empty text gives one empty token and a null text gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only token separator, as a regular expression: one U+0020 space.
TOKEN_SEPARATOR = " "


def token_array(text: Column | str) -> Column:
    """The tokens of ``text`` as an array; null for null text.

    ``limit=-1`` keeps trailing empty pieces, so joining the array with
    single spaces gives the text back exactly.
    """
    return F.split(F.col(text) if isinstance(text, str) else text, TOKEN_SEPARATOR, -1)


def code_point_length(word: Column | str) -> Column:
    """Length in Unicode code points (a decomposed accent counts as one)."""
    return F.length(F.col(word) if isinstance(word, str) else word)
