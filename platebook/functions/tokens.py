"""Item-name tokens for the favourite-products analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII letters, digits and underscore after lower-casing:
# every other character separates, so accented letters split a word.
TOKEN_REGEX = "[a-z0-9_]+"

# A cloud word starts with an ASCII letter and is longer than three characters.
CLOUD_WORD_REGEX = "^[a-z]"
CLOUD_WORD_MIN_LENGTH = 4


def item_tokens(name: str | Column, pattern: str = TOKEN_REGEX) -> Column:
    """Lower-cased word tokens of a text, in order, repeats kept; [] for NULL."""
    c = F.col(name) if isinstance(name, str) else name
    tokens = F.regexp_extract_all(F.lower(c), F.lit(pattern), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def is_cloud_word(token: str | Column) -> Column:
    """True for tokens that may appear in the word cloud."""
    c = F.col(token) if isinstance(token, str) else token
    return c.rlike(CLOUD_WORD_REGEX) & (F.length(c) >= CLOUD_WORD_MIN_LENGTH)
