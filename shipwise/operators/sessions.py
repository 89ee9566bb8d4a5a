"""Visitor sessions of the access log.

Some addresses make a large share of all visits, so no step gathers an address as a whole:
visits are added up per minute and product, sessions are cut within a day, and only one row
per address and day decides which of them go on over midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.sources.sinks import stored

GAP_MINUTES = 30


def web_sessions(visits: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: address, first and last visit, visits and distinct products.

    A visit belongs to the session of the one before if it comes at most ``gap_minutes`` later.
    Visits without an address or a time are left out; repeated ones count each time.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    at = F.col("visit_timestamp")
    pages = (visits.where(F.col("ip_address").isNotNull() & at.isNotNull())
             .groupBy("ip_address", F.to_date(at).alias("day"), "visit_timestamp", "product_name")
             .agg(F.count(F.lit(1)).alias("visits")))
    in_day = Window.partitionBy("ip_address", "day").orderBy("visit_timestamp")
    pages = stored(pages.withColumn("starts", F.when(at > F.lag(at).over(in_day) + gap, at))
                   .withColumn("session_start", F.max("starts").over(in_day)).drop("starts"), "session-pages")

    # The first visits of a day may continue a session of the days before.
    by_day = Window.partitionBy("ip_address").orderBy("day")
    last_before = F.lag("last").over(by_day)
    days = (pages.groupBy("ip_address", "day")
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.max("session_start").alias("later"))
            .withColumn("opens", F.when(last_before.isNull() | (F.col("first") > last_before + gap), F.col("first")))
            .withColumn("open", F.coalesce("opens", F.last(F.coalesce("later", "opens"), True).over(
                by_day.rowsBetween(Window.unboundedPreceding, -1))))
            .select("ip_address", "day", "open"))
    return (pages.join(days, ["ip_address", "day"])
            .groupBy("ip_address", F.coalesce("session_start", "open").alias("session_start"), "product_name")
            .agg(F.max(at).alias("session_end"), F.sum("visits").alias("visits"))
            .groupBy("ip_address", "session_start")
            .agg(F.max("session_end").alias("session_end"), F.sum("visits").alias("visits"),
                 F.count("product_name").alias("products")))
