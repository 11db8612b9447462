"""Calendar features of a post date and resolution of relative age labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posting slots by hour of day, as (first hour, last hour, label); every other
# hour is the evening slot.
TIME_SLOTS = (
    (6, 8, "Tôt le matin"),
    (9, 11, "Milieu de matinée"),
    (12, 16, "Après-midi"),
    (17, 19, "Fin de journée"),
)
EVENING_SLOT = "Soir"


def day_of_week(date: Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7; null date gives null."""
    return (F.weekday(date) + 1).cast("int")


def hour(date: Column) -> Column:
    """Hour 0-23 of the date; null date gives null."""
    return F.hour(date).cast("int")


def time_of_day(hour_col: Column) -> Column:
    """Posting slot of an hour; a null hour gives a null slot, not the evening."""
    expr = None
    for first, last, label in TIME_SLOTS:
        cond = hour_col.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(hour_col.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(EVENING_SLOT))
    )


def _stored(time: Column) -> Column:
    """A naive time as the collector writes it, to the second and whatever the session's time zone."""
    return F.left(time.cast("timestamp_ntz").cast("string"), F.lit(19))


def resolve_relative_date(label: Column, captured_at: Column) -> Column:
    """The date string the collector stores for an age label seen at ``captured_at``.

    A label containing 'N/A' stays 'N/A'. Otherwise N is the label's first
    whitespace-separated token read as an integer, and the lower-cased label is
    searched for 'min', 'h', 'd', 'w', 'mois' in that order. Minutes and hours
    are subtracted from the capture time; days, weeks and 30-day months move the
    calendar back and print noon. No unit, or a non-integer N, leaves the label
    unchanged (so '3h' and '2 sem.' stay as they are, and '2 months' reads as
    two hours, as the collector did).
    """
    lowered = F.lower(label)
    first_token = F.regexp_extract(label, r"^[\p{IsWhite_Space}\x1c-\x1f]*([^\p{IsWhite_Space}\x1c-\x1f]+)", 1)
    # An integer token: optional sign, digits, single '_' allowed between digits.
    n = F.when(
        first_token.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$"),
        F.regexp_replace(first_token, "_", "").try_cast("int"),
    )
    minus_minutes = _stored(captured_at - F.make_dt_interval(F.lit(0), F.lit(0), n))
    minus_hours = _stored(captured_at - F.make_dt_interval(F.lit(0), n))
    minus_days = F.concat(F.date_sub(F.to_date(captured_at), n).cast("string"), F.lit(" 12:00:00"))
    minus_weeks = F.concat(F.date_sub(F.to_date(captured_at), n * 7).cast("string"), F.lit(" 12:00:00"))
    minus_months = F.concat(F.date_sub(F.to_date(captured_at), n * 30).cast("string"), F.lit(" 12:00:00"))
    resolved = (
        F.when(lowered.contains("min"), minus_minutes)
        .when(lowered.contains("h"), minus_hours)
        .when(lowered.contains("d"), minus_days)
        .when(lowered.contains("w"), minus_weeks)
        .when(lowered.contains("mois"), minus_months)
    )
    return (
        F.when(label.isNull(), F.lit(None).cast("string"))
        .when(label.contains("N/A"), F.lit("N/A"))
        .when(n.isNull(), label)
        .otherwise(F.coalesce(resolved, label))
    )
