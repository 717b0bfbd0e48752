"""A trained forecast of each station's parked bikes one hour ahead.

A linear regression predicts how much the stock will change within the hour.  It sees how
far the station is from what is usual at this and at the coming hour, how the usual stock
changes between them, and how the stock changed over the last hour.  Usual stock is the
station's mean per half hour and day type in the training feed.

Training reads the past feed only.  A prediction adds the station's readings up to its own
time, so nothing later can change it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.calendar import with_day_type
from dockflow.functions.timekeys import utc_ymd
from dockflow.operators import snapshots as snap_ops
from dockflow.operators.joins import broadcast_if_small
from dockflow.plans import model
from dockflow.session import materialize
from dockflow.sources.tables import read_feed

AHEAD_SECONDS = 3_600
SLOT_SECONDS = 1_800
FEATURES = ["above_usual", "above_next_usual", "usual_change", "last_change", "has_last", "is_known"]


def shifted(time: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(time) + seconds)


def counted_readings(feed: DataFrame) -> DataFrame:
    """Valid readings with a count."""
    return snap_ops.valid_readings(snap_ops.decode_snapshots(feed)).where(F.col("tot_prk_cnt").isNotNull()).select(
        "stt_id", "crt_dttm", F.col("tot_prk_cnt").alias("stock"))


def with_slot(readings: DataFrame, holidays: DataFrame, time: Column, name: str) -> DataFrame:
    """Add ``name``, the half hour and day type of ``time``; days are labelled once, not once per reading."""
    days = with_day_type(readings.select(utc_ymd(time).alias("_ymd")).distinct(), holidays, "_ymd")
    slot = F.floor(F.pmod(F.unix_seconds(time), F.lit(86_400)) / SLOT_SECONDS)
    return (readings.withColumn("_ymd", utc_ymd(time)).join(broadcast_if_small(days), "_ymd")
            .withColumn(name, F.concat_ws(" ", "day_type", slot)).drop("_ymd", "day_type"))


def usual_stock(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean stock per station, half hour and day type."""
    return with_slot(readings, holidays, F.col("crt_dttm"), "slot").groupBy("stt_id", "slot").agg(F.avg("stock").alias("usual"))


def with_features(readings: DataFrame, usual: DataFrame, holidays: DataFrame) -> DataFrame:
    """Readings that have another one exactly an hour later, as ``next_stock``, with the model's features."""
    later = readings.select("stt_id", shifted(F.col("crt_dttm"), -AHEAD_SECONDS).alias("crt_dttm"), F.col("stock").alias("next_stock"))
    earlier = readings.select("stt_id", shifted(F.col("crt_dttm"), AHEAD_SECONDS).alias("crt_dttm"), F.col("stock").alias("last_stock"))
    keyed = readings.join(later, ["stt_id", "crt_dttm"]).join(earlier, ["stt_id", "crt_dttm"], "left")
    keyed = with_slot(keyed, holidays, F.col("crt_dttm"), "slot")
    keyed = with_slot(keyed, holidays, shifted(F.col("crt_dttm"), AHEAD_SECONDS), "next_slot")
    next_usual = usual.select("stt_id", F.col("slot").alias("next_slot"), F.col("usual").alias("next_usual"))
    known = F.col("usual").isNotNull() & F.col("next_usual").isNotNull()
    or_zero = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    return keyed.join(usual, ["stt_id", "slot"], "left").join(next_usual, ["stt_id", "next_slot"], "left").select(
        "stt_id", "crt_dttm", "stock", "next_stock",
        F.when(known, F.col("stock") - F.col("usual")).otherwise(0.0).alias("above_usual"),
        F.when(known, F.col("stock") - F.col("next_usual")).otherwise(0.0).alias("above_next_usual"),
        F.when(known, F.col("next_usual") - F.col("usual")).otherwise(0.0).alias("usual_change"),
        or_zero(F.col("stock") - F.col("last_stock")).alias("last_change"),
        F.col("last_stock").isNotNull().cast("double").alias("has_last"), known.cast("double").alias("is_known"))


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit the change of stock within the hour; without examples there is no model."""
    if examples.isEmpty():
        return None
    change = examples.withColumn("change", (F.col("next_stock") - F.col("stock")).cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(labelCol="change", predictionCol="predicted_change", regParam=0.01)]).fit(change)


def predict(rows: DataFrame, fitted: PipelineModel | None) -> DataFrame:
    """Current, observed and predicted stock; without a model no change is predicted."""
    out = fitted.transform(rows) if fitted else rows.withColumn("predicted_change", F.lit(0.0))
    return out.select("stt_id", "crt_dttm", F.col("stock").alias("current_stock"), F.col("next_stock").alias("observed_stock"),
                      F.greatest(F.col("stock") + F.col("predicted_change"), F.lit(0.0)).alias("predicted_stock"))


def next_hour_stock_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the past feed and predict every reading of the later feed that can be checked an hour on."""
    holidays = model.holidays(spark, tables_dir)
    past = materialize(counted_readings(model.feed(spark, tables_dir)))
    usual = materialize(usual_stock(past, holidays))
    fitted = train(materialize(with_features(past, usual, holidays)))
    later = materialize(counted_readings(read_feed(spark, tables_dir, "later_station_feed")))
    return predict(with_features(later, usual, holidays), fitted)
