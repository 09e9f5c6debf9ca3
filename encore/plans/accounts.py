"""What an account's behaviour tells: who is about to leave, and who isn't a person."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, elapsed_micros, utc_date, utc_hour, utc_instant, whole_units
from encore.operators.predicates import filter_event_type
from encore.operators.sessionize import number_sessions
from encore.plans.staging import timed_events

CHURN_CUTOFF = "2024-06-17"
#: Days of plays that make a listener active, days without any that make them gone, and how many earlier periods teach.
ACTIVE_DAYS, GONE_DAYS, LESSONS = 28, 14, 2

CHURN_FEATURES = ("since_last", "plays_week", "plays", "days", "since_first", "songs")

#: An account shows a sign of automation from these values on.
LEAST_GAPS, REGULAR_SHARE = 30, 0.5
AWAKE_HOURS, AWAKE_DAYS = 20, 2
#: Plays a day, in multiples of what 99 of 100 listeners stay below.
VOLUME_FACTOR = 3.0


def churn_examples(plays: DataFrame, cuts: list[str]) -> DataFrame:
    """For each instant of ``cuts``, the listeners active before it: behaviour until then, and whether they left after it.

    All features are sums, extremes and bit sets, which map tasks reduce before
    the shuffle, whatever one account's share.
    """
    at = F.explode(F.array(*[F.struct(F.lit(cut).alias("cut"), utc_instant(cut).alias("instant")) for cut in cuts])).alias("_at")
    ahead = elapsed_micros("_at.instant", "event_timestamp")
    rows = plays.select("user_id", "event_timestamp", "song_id", at).select("_at.cut", "user_id", "song_id", ahead.alias("_ahead")).where(
        (F.col("_ahead") <= ACTIVE_DAYS * MICROS_PER_DAY) & (F.col("_ahead") > -GONE_DAYS * MICROS_PER_DAY)
    )
    before, days = F.col("_ahead") > 0, F.col("_ahead") / MICROS_PER_DAY
    # The cut's own instant belongs to the time after it.
    day_bit = F.expr(f"shiftleft(1L, cast(least(_ahead div {MICROS_PER_DAY}, {ACTIVE_DAYS - 1}) AS int))")
    return rows.groupBy("cut", "user_id").agg(
        F.min(F.when(before, days)).alias("since_last"),
        F.count_if(before & (days <= 7)).alias("plays_week"),
        F.count_if(before).alias("plays"),
        F.bit_count(F.bit_or(F.when(before, day_bit))).alias("days"),
        F.max(F.when(before, days)).alias("since_first"),
        F.approx_count_distinct(F.when(before, F.col("song_id"))).alias("songs"),
        (F.count_if(~before) == 0).alias("churned"),
    ).where("plays > 0")


def listener_churn_scores(timed: DataFrame, cutoff: str = CHURN_CUTOFF) -> DataFrame:
    """How likely each listener active before ``cutoff`` is to play nothing in the two weeks after it.

    A logistic regression learns from the same question asked two and four weeks
    earlier, whose answers were known at the cutoff. Later events only tell
    whether the listener did leave (``churned``).
    """
    earlier = [(datetime.fromisoformat(cutoff) - timedelta(days=GONE_DAYS * k)).isoformat() for k in range(1, LESSONS + 1)]
    examples = churn_examples(filter_event_type(timed), [cutoff, *earlier]).checkpoint()
    logged = examples.select("cut", "user_id", "churned", *[F.log1p(F.col(c).cast("double")).alias(c) for c in CHURN_FEATURES])
    rows = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw").transform(logged).withColumn("label", F.col("churned").cast("double"))
    past, now = rows.where(F.col("cut") != cutoff), rows.where(F.col("cut") == cutoff)
    if past.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("churn_score"), "churned")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(past)
    model = LogisticRegression(regParam=0.01).fit(scaler.transform(past))
    scored = model.transform(scaler.transform(now))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_score"), "churned")


def automated_listeners(timed: DataFrame) -> DataFrame:
    """Accounts that behave like machines, with the signs that give them away.

    Three signs count: ``regular`` (half or more of the pauses between plays in a
    session have the same length to the second), ``sleepless`` (plays in 20 or
    more hours of a day, on several days) and ``busy`` (three times the plays a
    day that 99 of 100 listeners stay below). One sign makes a suspect, whose
    plays deserve a look; ``automated`` takes a regular rhythm or two signs.
    """
    plays = filter_event_type(timed).select("user_id", "event_timestamp")
    pauses = number_sessions(plays).where(F.col("gap_minutes") <= 30).select(
        "user_id", whole_units(elapsed_micros("event_timestamp", "previous_event_timestamp"), MICROS_PER_SECOND).alias("_pause")
    ).where(F.col("_pause") > 0)
    rhythm = pauses.groupBy("user_id", "_pause").count().groupBy("user_id").agg(
        F.sum("count").alias("pauses"), (F.max("count") / F.sum("count")).alias("same_pause_share")
    )
    hours = plays.groupBy("user_id", utc_hour("event_timestamp").alias("_hour")).agg(F.count(F.lit(1)).alias("n"))
    days = hours.groupBy("user_id", utc_date("_hour").alias("_day")).agg(F.count(F.lit(1)).alias("_hours"), F.sum("n").alias("n"))
    volume = days.groupBy("user_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("active_days"), F.count_if(F.col("_hours") >= AWAKE_HOURS).alias("sleepless_days")
    ).withColumn("plays_a_day", F.col("plays") / F.col("active_days")).checkpoint()
    usual = volume.agg(F.percentile_approx("plays_a_day", 0.99, 10_000)).first()[0] or 0.0
    signs = {
        "regular": (F.col("pauses") >= LEAST_GAPS) & (F.col("same_pause_share") >= REGULAR_SHARE),
        "sleepless": F.col("sleepless_days") >= AWAKE_DAYS,
        "busy": F.col("plays_a_day") > VOLUME_FACTOR * usual,
    }
    named = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in signs.items()]))
    found = volume.join(rhythm, "user_id", "left").withColumn("signs", named).where(F.size("signs") > 0)
    return found.select(
        "user_id", "plays", "active_days", "plays_a_day", "sleepless_days", F.coalesce("same_pause_share", F.lit(0.0)).alias("same_pause_share"),
        "signs", (F.array_contains("signs", "regular") | (F.size("signs") > 1)).alias("automated"),
    )


def listener_churn_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listener_churn_scores(timed_events(spark, tables_dir))


def automated_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return automated_listeners(timed_events(spark, tables_dir))
