"""Validation of raw records: one status per record, and the parsed reading.

Each record is labelled with the first rule it breaks, in this order:

``no_payload``
    the value is null, or non-empty and only commas;
``unknown_sensor``
    the first field is not exactly a provisioned token (case, blanks and
    Unicode forms matter; the empty text lands here);
``bad_arity``
    not exactly the feed's field count after trailing commas are removed;
``bad_number``
    a measurement is not a JVM number (see ``agroflux.functions.numbers``);
``bad_timestamp``
    (CO2 and soil feeds) the payload time is malformed or impossible;
``ok``
    otherwise.

All three feeds are labelled in one pass over the records; the token lookup
is a join to the sensor map, broadcast when its size allows. The clean
readings and the reject counts are both plain queries on the status column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.functions.numbers import jvm_double
from agroflux.functions.text import decode_payload, first_field, only_commas, payload_fields
from agroflux.functions.times import parse_payload_time
from agroflux.operators.feeds import CO2, FEEDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY, FeedSpec, feed

NO_PAYLOAD = "no_payload"
UNKNOWN_SENSOR = "unknown_sensor"
BAD_ARITY = "bad_arity"
BAD_NUMBER = "bad_number"
BAD_TIMESTAMP = "bad_timestamp"
OK = "ok"
STATUSES = (NO_PAYLOAD, UNKNOWN_SENSOR, BAD_ARITY, BAD_NUMBER, BAD_TIMESTAMP, OK)

LABELLED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "value",
    "value_text",
    "token",
    "status",
    "sensorId",
    "temperature",
    "humidity",
    "co2",
    "soilMoisture",
    "event_time",
]


def _by_topic(values: dict[str, Column | int]) -> Column:
    """A value chosen by the record's topic (null for any other topic)."""
    out = None
    for topic, v in values.items():
        cond = F.col("topic") == topic
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out


def label_records(
    records: DataFrame, sensor_ids: DataFrame, topics: list[str] | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Label every record of ``topics`` (default all three feeds).

    Returns ``LABELLED_COLUMNS``: the record's identity and time, the raw
    ``value``, its decoded ``value_text``, the first-field ``token``, the
    ``status``, ``sensorId`` whenever the token is known, and the measurement
    and payload-time columns of the record's feed, set only when ``ok``.
    Columns named in ``carry`` are passed through after those.
    """
    specs = [feed(t) for t in (topics or list(FEEDS))]
    wanted = [s.topic for s in specs]
    decoded = records.where(F.col("topic").isin(wanted)).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        decode_payload(F.col("value")).alias("value_text"),
        *carry,
    )
    # Every parse runs here, below the join to the sensor map. The status
    # filters that follow then refer to these columns, so pushing them down
    # never copies (and re-runs) the parsing expressions.
    fields = payload_fields(F.col("value_text"))
    parsed = decoded.select(
        "*",
        first_field(F.col("value_text")).alias("token"),
        (F.col("value").isNull() | only_commas(F.col("value_text"))).alias("_empty"),
        F.size(fields).alias("_n"),
        jvm_double(F.get(fields, 1)).alias("_m1"),
        F.when(F.col("topic") == TEMPERATURE_HUMIDITY.topic, jvm_double(F.get(fields, 2))).alias("_m2"),
        F.when(F.col("topic") != TEMPERATURE_HUMIDITY.topic, parse_payload_time(F.get(fields, 2))).alias("_t"),
    )
    tokens = sensor_ids.select("token", "sensorId")
    staged = parsed.join(tokens, on="token", how="left")
    arity = _by_topic({s.topic: s.field_count for s in specs})
    two_measures = F.col("topic") == TEMPERATURE_HUMIDITY.topic
    numbers_ok = F.col("_m1").isNotNull() & (~two_measures | F.col("_m2").isNotNull())
    time_ok = ~F.col("topic").isin(CO2.topic, SOIL_MOISTURE.topic) | F.col("_t").isNotNull()
    status = (
        F.when(F.col("_empty"), F.lit(NO_PAYLOAD))
        .when(F.col("sensorId").isNull(), F.lit(UNKNOWN_SENSOR))
        .when(F.col("_n") != arity, F.lit(BAD_ARITY))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .when(~time_ok, F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(OK))
    )
    labelled = staged.withColumn("status", status)
    is_ok = F.col("status") == OK

    def measure(spec: FeedSpec, src: str) -> Column:
        return F.when(is_ok & (F.col("topic") == spec.topic), F.col(src))

    return labelled.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        "value_text",
        "token",
        "status",
        "sensorId",
        measure(TEMPERATURE_HUMIDITY, "_m1").alias("temperature"),
        measure(TEMPERATURE_HUMIDITY, "_m2").alias("humidity"),
        measure(CO2, "_m1").alias("co2"),
        measure(SOIL_MOISTURE, "_m1").alias("soilMoisture"),
        F.when(is_ok, F.col("_t")).alias("event_time"),
        *carry,
    )


def feed_view(labelled: DataFrame, topic: str) -> DataFrame:
    """One feed's labelled rows in that feed's own columns.

    ``topic, partition, offset, timestamp, value_text, status, sensorId``,
    then the feed's measurements, then ``event_time`` for payload-timed feeds.
    """
    spec = feed(topic)
    cols = ["topic", "partition", "offset", "timestamp", "value_text", "status", "sensorId", *spec.measures]
    if spec.payload_event_time:
        cols.append("event_time")
    return labelled.where(F.col("topic") == topic).select(*cols)


def ok_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("status") == OK)


def sensor_readings(labelled: DataFrame) -> DataFrame:
    """Clean temperature and humidity readings: zero or one row per record."""
    return ok_rows(labelled.where(F.col("topic") == TEMPERATURE_HUMIDITY.topic)).select(
        "sensorId", "timestamp", "temperature", "humidity"
    )


def feed_event_time() -> Column:
    """Event time of a labelled row: payload time on CO2 and soil, record time otherwise."""
    return F.when(F.col("topic") == TEMPERATURE_HUMIDITY.topic, F.col("timestamp")).otherwise(F.col("event_time"))


# The validator's steps one at a time, as the sensors' original consumer ran
# them: decode, normalise the token, keep known sensors, keep the right field
# count, parse the measurements.

UNKNOWN = "Unknown"


def decode_records(records: DataFrame, topic: str = TEMPERATURE_HUMIDITY.topic) -> DataFrame:
    """``value_text`` (UTF-8, invalid sequences replaced) and record time of one topic."""
    return records.where(F.col("topic") == topic).select(
        decode_payload(F.col("value")).alias("value_text"), "timestamp"
    )


def normalize_sensor_id(decoded: DataFrame, sensor_ids: DataFrame) -> DataFrame:
    """Add ``token`` and the normalised ``sensorId`` (``Unknown`` when not provisioned).

    Records with a null payload are left out. Nothing is trimmed or folded.
    """
    tokens = sensor_ids.select(F.col("token").alias("_tok"), F.col("sensorId").alias("_sid"))
    with_token = decoded.where(F.col("value_text").isNotNull()).withColumn("token", first_field(F.col("value_text")))
    joined = with_token.join(tokens.withColumnRenamed("_tok", "token"), on="token", how="left")
    return joined.withColumn("sensorId", F.coalesce(F.col("_sid"), F.lit(UNKNOWN))).drop("_sid")


def filter_known_sensors(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("sensorId") != UNKNOWN)


def filter_field_count(known: DataFrame, count: int = TEMPERATURE_HUMIDITY.field_count) -> DataFrame:
    return known.where(F.size(payload_fields(F.col("value_text"))) == count)


def parse_measurements(counted: DataFrame, names: tuple[str, ...] = TEMPERATURE_HUMIDITY.measures) -> DataFrame:
    """Parse fields 2.. as the named measurements; drop records where any fails."""
    fields = payload_fields(F.col("value_text"))
    parsed = counted.select(
        "*", *[jvm_double(F.get(fields, i + 1)).alias(n) for i, n in enumerate(names)]
    )
    kept = parsed
    for n in names:
        kept = kept.where(F.col(n).isNotNull())
    return kept


def payload_time_field(records: DataFrame, topics: tuple[str, ...] = (CO2.topic, SOIL_MOISTURE.topic)) -> DataFrame:
    """The payload time text of payload-timed records and its parsed time.

    ``time_text`` is the third of the fields that the validators read (so
    ``'sensor1,1.0,'`` has none), null when there are fewer than three.
    """
    time_text = F.get(payload_fields(decode_payload(F.col("value"))), 2)
    return (
        records.where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
        .select("topic", "partition", "offset", time_text.alias("time_text"))
        .withColumn("payload_time", parse_payload_time(F.col("time_text")))
    )


# ASCII white space, and the letters that a misspelled token may have in the other case.
_BLANKS = "\t\n\x0b\f\r "
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def revalidate_rejects(labelled: DataFrame, sensor_ids: DataFrame) -> DataFrame:
    """Records of unknown sensors, labelled again with their token trimmed and in lower case.

    One row per broker record: its identity and time, the new ``status``,
    ``sensorId`` if the token is now known, and the reading if all of the
    record is right. Nothing but blanks and A to Z is repaired.
    """
    rejects = labelled.where(F.col("status") == UNKNOWN_SENSOR).dropDuplicates(["topic", "partition", "offset"])
    token = F.translate(F.trim("token", F.lit(_BLANKS)), _UPPER, _LOWER)
    rest = F.substring(F.col("value_text"), F.length("token") + 1, F.length("value_text"))
    repaired = rejects.select("topic", "partition", "offset", "timestamp", F.concat(token, rest).cast("binary").alias("value"))
    found = label_records(repaired, sensor_ids)
    is_ok = F.col("status") == OK
    return found.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        # A blank token before nothing but commas leaves no payload; its sensor is as unknown as before.
        F.when(F.col("sensorId").isNull(), UNKNOWN_SENSOR).otherwise(F.col("status")).alias("status"),
        "sensorId",
        F.when(is_ok, feed_event_time()).alias("event_time"),
        "temperature",
        "humidity",
        "co2",
        "soilMoisture",
    )
