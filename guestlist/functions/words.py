"""Split comma-separated topic lists into topic names, tokens and keywords."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words excluded from keywords, matched case-insensitively.
STOP_WORDS = ("and",)

# Split on commas and ASCII whitespace, trimming characters up to U+0020 from both ends of each token.
_SEPARATOR_PATTERN = r"[\x00-\x08\x0E-\x1F]*+[,\s][,\x00-\x20]*+"
_WORD_PATTERN = r"\A\w+\z"


def tokens(topics: Column) -> Column:
    """Split a topic list into trimmed tokens, plus an empty first and last element. Null is treated as ''."""
    return F.split(
        F.concat(F.lit(","), F.coalesce(topics, F.lit("")), F.lit(",")),
        _SEPARATOR_PATTERN,
    )


def is_word(token: Column) -> Column:
    """Check that a token consists only of ASCII letters, digits and underscores."""
    return token.rlike(_WORD_PATTERN)


def is_keyword(token: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Check that a token is a word and not a stop word."""
    return is_word(token) & ~F.lower(token).isin([word.lower() for word in stop_words])


def topic_names(topics: Column) -> Column:
    """Return the distinct, non-empty names in a topic list, trimmed of spaces and sorted."""
    names = F.split(F.trim(topics), " *, *")
    return F.sort_array(F.array_distinct(F.array_remove(names, "")))
