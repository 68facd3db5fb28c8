"""People active over any span of days, from small summaries of each day.

A day's summary holds, per nationality, the number of messages and two sketches: one of
the distinct emails and one of the stated ages. Sketches merge, so a person who is
active on several days of a span counts once, and no message is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.functions import columns as C

# 2^12 registers: within 2% of the number of people. 800 items: a median within 1% of the ranks.
PEOPLE_REGISTERS = 12
AGE_ITEMS = 800


def daily_summaries(rows: DataFrame) -> DataFrame:
    """``day, nat, messages, people, ages`` from distinct kept messages with ``msg_ts, nat, email, age``."""
    return rows.groupBy(C.utc_day("msg_ts").alias("day"), "nat").agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_agg("email", F.lit(PEOPLE_REGISTERS)).alias("people"),
        F.kll_sketch_agg_bigint(F.col("age").cast("long"), F.lit(AGE_ITEMS)).alias("ages"),
    )


def audience(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Messages, people and median age per nationality in the days up to each date.

    ``day, span_days, nat, messages, people, median_age`` for every date from the first
    to the last summary, where the span has messages. Each summary takes part in as many dates
    as the span is long, so the work goes by days and nationalities, not by messages.
    """
    last = summaries.agg(F.max("day").alias("last"))  # one row
    until = F.least("last", F.date_add("day", F.col("span_days") - 1))
    shown = (
        summaries.crossJoin(F.broadcast(last))
        .withColumn("span_days", F.explode(F.array(*[F.lit(s) for s in spans])))
        .withColumn("day", F.explode(F.sequence("day", until)))
    )
    merged = shown.groupBy("day", "span_days", "nat").agg(
        F.sum("messages").alias("messages"),
        F.hll_union_agg("people").alias("people"),
        F.kll_merge_agg_bigint("ages").alias("ages"),
    )
    median = F.when(F.kll_sketch_get_n_bigint("ages") > 0, F.kll_sketch_get_quantile_bigint("ages", F.lit(0.5)))
    return merged.select(
        "day", "span_days", "nat", "messages",
        F.greatest(F.hll_sketch_estimate("people"), F.lit(1)).cast("long").alias("people"),
        median.cast("int").alias("median_age"),
    )
