"""Flares seen in the flux itself, next to those that the catalogue lists.

The training table labels every flare that no catalogue lists as quiet. These jobs find such flares and
complete the labels with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.flare import class_letter
from ..functions.time import US_PER_MINUTE, minute_start, to_micros
from ..operators.flares import detect_flares
from ..operators.labels import align_events, strongest_ahead
from ..operators.spans import count_inside
from ..session import materialize
from .catalogue import merged_catalogue
from .flux import clean_flux
from .training import LABEL_HORIZON_MIN, kept_rows


def flares_with_events(series: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The flares of ``series`` and ``catalogue_events``: how many events peak from a flare's first to
    its last minute."""
    flares = detect_flares(series).withColumns({
        "start_us": to_micros("start_time"), "end_us": to_micros("end_time") + F.lit(US_PER_MINUTE - 1)})
    events = catalogue.select(to_micros("datetime").alias("event_us"))
    return count_inside(materialize(flares), events, "event_us").select(
        "start_time", "end_time", "peak_time", "peak_log", F.col("inside").alias("catalogue_events"))


def detect_flux_flares(spark: SparkSession, root: str) -> DataFrame:
    """Flares of the cleaned series, and how many catalogue events fall into each."""
    return flares_with_events(clean_flux(spark, root), merged_catalogue(spark, root)).select(
        "start_time", "end_time", "peak_time", "peak_log", "catalogue_events")


def class_of_flux(peak_log: Column | str) -> Column:
    """Letter of the flare class for a peak's log flux: X from 1e-4 W/m², M, C, and B for the rest."""
    c = F.col(peak_log) if isinstance(peak_log, str) else peak_log
    return F.when(c >= -4, "X").when(c >= -5, "M").when(c >= -6, "C").otherwise("B")


def completed_labels(series: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(time, label, label_completed)`` of each training row: the label from the catalogue alone, and
    with the flares that flux shows and no event covers."""
    series, catalogue = materialize(series), materialize(catalogue)
    missing = (flares_with_events(series, catalogue).filter("catalogue_events = 0")
               .select(F.col("peak_time").alias("datetime"), class_of_flux("peak_log").alias("class")))
    labelled = kept = materialize(kept_rows(series).select("time"))
    for name, events in {"label": catalogue,
                         "label_completed": materialize(catalogue.unionByName(missing))}.items():
        marks = align_events(kept, events).filter("aligned > 0")
        labelled = strongest_ahead(labelled, marks, "aligned", [LABEL_HORIZON_MIN], [name])
    return labelled


def relabel_missing_flares(spark: SparkSession, root: str) -> DataFrame:
    """Training labels, and the same labels with flares that no catalogue lists."""
    return completed_labels(clean_flux(spark, root), merged_catalogue(spark, root))


def epoch_profile(series: DataFrame, catalogue: DataFrame, reach_min: int = 180) -> DataFrame:
    """Mean course of log flux around the events of each class letter, minute by minute.

    Events meet the series in blocks of minutes, and their minutes are summed where they met. So neither
    the network nor a broadcast ever carries a row for each event and minute.
    """
    minute = (minute_start("datetime") / F.lit(US_PER_MINUTE)).cast("long")
    letter = class_letter("class")
    width = F.lit(reach_min + 1)
    first, last = ((F.floor((minute + F.lit(k)) / width)).cast("long") for k in (-reach_min, reach_min))
    # Events of a minute share its rows, so each series row is met once for each letter and minute.
    events = (catalogue.filter(letter != "other")
              .select(letter.alias("letter"), minute.alias("event_minute"), F.explode(F.sequence(first, last)).alias("_block"))
              .groupBy("letter", "event_minute", "_block").agg(F.count("*").alias("n")))
    rows = series.select((minute_start("time") / F.lit(US_PER_MINUTE)).cast("long").alias("minute"), "flux_log")
    blocks = (rows.groupBy(F.floor(F.col("minute") / width).cast("long").alias("_block"))
              .agg(F.collect_list(F.struct("minute", "flux_log")).alias("rows")))
    met = (events.join(blocks, "_block").select("letter", "event_minute", "n", F.inline("rows"))
           .withColumn("minute_offset", F.col("minute") - F.col("event_minute"))
           .filter(F.abs("minute_offset") <= reach_min))
    one = F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_one")
    return (met.select("letter", "minute_offset", "flux_log", one)
            .groupBy("letter", "minute_offset")
            .agg(F.count("*").alias("events"), F.avg("flux_log").alias("mean_log"),
                 F.stddev_samp("flux_log").alias("std_log")))


def flare_epoch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Course of log flux from three hours before to three hours after the flares of each class."""
    return epoch_profile(clean_flux(spark, root), merged_catalogue(spark, root))
