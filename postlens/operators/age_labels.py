"""Virality among posts of the same age: a post collected an hour after publication has had no time to be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.features import VIRAL_QUANTILE

# First day of each age band, as the site's age labels step: hours, days, weeks, months, years.
AGE_BANDS = (0, 1, 7, 30, 365)


def age_fair_labels(checked: DataFrame, q: float = VIRAL_QUANTILE) -> DataFrame:
    """Label every sound row as viral among all rows, and among the rows of its age band.

    ``checked`` has the columns of ``validation.check_rows``; rows with a reason against loading them are left out. Age is
    in calendar days from publication to capture; a date after the capture counts as age 0. Thresholds are nearest-rank
    percentiles of shares, ranked on counts of equal values in one pass; the driver receives one number per band.
    """
    age = F.datediff(F.col("captured_at"), F.col("read.date"))
    band = F.lit(AGE_BANDS[0])
    for first in AGE_BANDS[1:]:
        band = F.when(age >= first, F.lit(first)).otherwise(band)
    rows = checked.where(F.size("reasons") == 0).select(
        "run", "theme", "position", band.cast("int").alias("age_from"), F.col("read.shares").alias("shares"))

    everyone = -1
    counts = rows.groupBy("age_from", "shares").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("among", F.explode(F.array("age_from", F.lit(everyone)))).groupBy("among", "shares").agg(
        F.sum("n").alias("n"))
    group = Window.partitionBy("among")
    ranked = counts.select("among", "shares", F.sum("n").over(group.orderBy("shares")).alias("upto"),
                           F.sum("n").over(group).alias("total"))
    reached = ranked.where(F.col("upto") > F.floor((F.col("total") - 1) * F.lit(q) + 0.5))
    least = {row.among: row.least for row in reached.groupBy("among").agg(F.min("shares").alias("least")).collect()}

    for_age = F.lit(None).cast("bigint")
    for first in AGE_BANDS:
        for_age = F.when(F.col("age_from") == first, F.lit(least.get(first)).cast("bigint")).otherwise(for_age)
    return rows.select("run", "theme", "position", "age_from",
                       (F.col("shares") >= F.lit(least.get(everyone)).cast("bigint")).alias("is_viral"),
                       (F.col("shares") >= for_age).alias("is_viral_for_age"))
