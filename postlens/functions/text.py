"""Column expressions over post text: hashtags, length and words.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is '#' followed by one or more Unicode letters, digits or '_'.
# Spelled with Unicode classes because Java's \w is ASCII-only and would cut
# '#Bénin' to '#B'.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def hashtag_array(text: Column) -> Column:
    """Every hashtag match in ``text``, in order, case and repeats kept."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)


def hashtags(text: Column) -> Column:
    """Hashtag matches joined by one space; '' when there is none."""
    return F.array_join(hashtag_array(text), " ")


def nbr_hashtags(text: Column) -> Column:
    """Number of hashtag matches in ``text`` as a bigint."""
    return F.size(hashtag_array(text)).cast("bigint")


def text_length(text: Column) -> Column:
    """Pieces of ``text`` split on each single space: '' gives 1, 'a  b ' gives 4.

    A newline does not split; a null text gives null.
    """
    return F.when(text.isNotNull(), F.size(F.split(text, " ", -1))).cast("int")


def words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))
