"""Encoding readings back into the wire format of their topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.functions.numbers import shortest_decimal_text
from agroflux.functions.times import utc_wall_text
from agroflux.operators.feeds import FEEDS, FeedSpec, feed


def encode_readings(readings: DataFrame, sensor_ids: DataFrame, topic: str) -> DataFrame:
    """Format clean readings of ``topic`` as ``topic, key, value`` records.

    ``key`` is the sensor's wire token, so a sensor's records stay in one
    broker partition. ``value`` is ``token,<measurements>,T``: numbers as the
    shortest plain decimal that reads back exactly, ``T`` the event time in
    UTC as ``yyyy-MM-dd HH:mm:ss.f``. Validating ``value`` gives the reading
    back. Any topic but the three feeds is an error.
    """
    spec = feed(topic)
    tokens = sensor_ids.select("sensorId", "token")
    joined = readings.join(tokens, on="sensorId", how="left")
    value = F.concat_ws(
        ",",
        F.col("token"),
        *[shortest_decimal_text(F.col(m)) for m in spec.measures],
        utc_wall_text(F.col(spec.event_time_column)),
    )
    return joined.select(F.lit(spec.topic).alias("topic"), F.col("token").alias("key"), value.alias("value"))


def encode_all_feeds(readings: DataFrame, sensor_ids: DataFrame) -> DataFrame:
    """``encode_readings`` for every feed at once, in one pass over labelled rows.

    ``readings`` are ok rows of ``label_records`` (all feeds, one column set);
    each row is encoded by its own topic's layout, with no per-topic re-read.
    """
    def own(column_of: Callable[[FeedSpec], str | None]) -> Column:
        """The column that each row's own feed names."""
        named = [(topic, column_of(spec)) for topic, spec in FEEDS.items()]
        return F.coalesce(*[F.when(F.col("topic") == topic, F.col(name)) for topic, name in named if name])

    # Numbers are formatted by their place in the payload, not once for every feed.
    places = range(max(len(spec.measures) for spec in FEEDS.values()))
    numbers = [own(lambda spec, i=i: spec.measures[i] if i < len(spec.measures) else None) for i in places]
    time = own(lambda spec: spec.event_time_column)
    rows = readings.select(
        "topic", "sensorId", time.alias("_time"), *[number.alias(f"_number{i}") for i, number in enumerate(numbers)]
    )
    joined = rows.join(sensor_ids.select("sensorId", "token"), on="sensorId", how="left")
    texts = [shortest_decimal_text(F.col(f"_number{i}")) for i in places]
    value = F.when(F.col("topic").isin(*FEEDS), F.concat_ws(",", "token", *texts, utc_wall_text(F.col("_time"))))
    return joined.select("topic", F.col("token").alias("key"), value.alias("value"))


def publish_records(
    records: DataFrame, path: str | None = None, *, fmt: str = "parquet", options: dict | None = None
) -> None:
    """Write encoded records to their topics with UTF-8 key and value bytes.

    With ``fmt="kafka"`` each row goes to its ``topic`` on the brokers named in
    ``options``; otherwise the records are stored at ``path`` partitioned by
    topic, one folder per topic, in the broker's key/value byte layout.
    """
    key, value = F.col("key").cast("binary"), F.col("value").cast("binary")
    out = records.select("topic", key.alias("key"), value.alias("value"))
    writer = out.write
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.format(fmt).partitionBy("topic").mode("errorifexists").save(path)
