"""The three sensor feeds and what their payloads carry.

One spec per feed drives validation and encoding, so the feeds share one
implementation. Payloads are ``token,<measurements...>,T`` where ``T`` is the
device's time text.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedSpec:
    """What one topic's payload holds.

    ``measures`` are the column names of the numeric fields after the token.
    With ``payload_event_time`` the last field is parsed as the event time;
    otherwise it is counted but never read and the record time is the event
    time.
    """

    topic: str
    measures: tuple[str, ...]
    payload_event_time: bool

    @property
    def field_count(self) -> int:
        return 1 + len(self.measures) + 1

    @property
    def event_time_column(self) -> str:
        return "event_time" if self.payload_event_time else "timestamp"


TEMPERATURE_HUMIDITY = FeedSpec("temperature_humidity", ("temperature", "humidity"), False)
CO2 = FeedSpec("co2", ("co2",), True)
SOIL_MOISTURE = FeedSpec("soil_moisture", ("soilMoisture",), True)

FEEDS: dict[str, FeedSpec] = {f.topic: f for f in (TEMPERATURE_HUMIDITY, CO2, SOIL_MOISTURE)}
MEASURE_FEEDS: dict[str, FeedSpec] = {m: f for f in FEEDS.values() for m in f.measures}


def feed(topic: str) -> FeedSpec:
    """The spec of ``topic``; any other name is an error."""
    try:
        return FEEDS[topic]
    except KeyError:
        raise ValueError(f"unknown feed topic {topic!r}; expected one of {sorted(FEEDS)}") from None
