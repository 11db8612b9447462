"""Column expressions: text, values, calendar and caption parsing."""

from postlens.functions.calendar import (
    day_of_week,
    hour,
    resolve_relative_date,
    time_of_day,
)
from postlens.functions.captions import follower_count
from postlens.functions.text import (
    HASHTAG_PATTERN,
    hashtag_array,
    hashtags,
    nbr_hashtags,
    text_length,
    words,
)

__all__ = [
    "HASHTAG_PATTERN",
    "day_of_week",
    "follower_count",
    "hashtag_array",
    "hashtags",
    "hour",
    "nbr_hashtags",
    "resolve_relative_date",
    "text_length",
    "time_of_day",
    "words",
]
