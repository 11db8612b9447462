"""Follower counts read from a profile caption such as '9 517 abonnés'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number that precedes 'abonné' (French) or 'follower' (English): a run of
# digits that may hold spaces and commas inside and starts and ends with a digit.
FOLLOWER_COUNT_PATTERN = r"(?U)(\d(?:[\d ,]*\d)?)\s*(?:abonné|follower)"

# Narrow no-break space and no-break space, removed before matching.
CAPTION_SPACES_PATTERN = "[\\u202f\\u00a0]"


def follower_count(caption: Column) -> Column:
    """Integer follower count of a caption; a missing caption or no match gives 0."""
    cleaned = F.regexp_replace(caption, CAPTION_SPACES_PATTERN, "")
    digits = F.regexp_replace(F.regexp_extract(cleaned, FOLLOWER_COUNT_PATTERN, 1), "[ ,]", "")
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0)).cast("bigint")
