"""Plain-Python statements of the record rules, written independently of the
Spark expressions, used as a brute-force check on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re

_JVM_BLANKS = "".join(chr(i) for i in range(0x21))
_DEC = re.compile(r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", re.ASCII)
_TIME = re.compile(
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,9}))?", re.ASCII
)
FIELD_COUNT = {"temperature_humidity": 4, "co2": 3, "soil_moisture": 3}


def jvm_number(text: str | None) -> float | None:
    """What java.lang.Double.parseDouble accepts, or None."""
    if text is None:
        return None
    t = text.strip(_JVM_BLANKS)
    sign = ""
    if t[:1] in ("+", "-"):
        sign, t = t[0], t[1:]
    if t == "NaN":
        return math.nan
    if t == "Infinity":
        return -math.inf if sign == "-" else math.inf
    if t[-1:] in ("d", "D", "f", "F"):
        t = t[:-1]
    if t[:2] in ("0x", "0X"):
        if "p" not in t.lower():
            return None
        mant, _, exp = t[2:].lower().partition("p")
        if not mant or mant == "." or not re.fullmatch(r"[0-9a-f]*\.?[0-9a-f]*", mant):
            return None
        if not re.fullmatch(r"[+-]?[0-9]+", exp):
            return None
        return float.fromhex(sign + "0x" + mant + "p" + exp)
    if not _DEC.fullmatch(t):
        return None
    return float(sign + t)


def fields(text: str) -> list[str]:
    return text.rstrip(",").split(",") if text.rstrip(",") else [""]


def payload_time(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = _TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = (m.group(7) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime(y, mo, d, h, mi, s, int(frac), tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def label(value: bytes | None, topic: str, tokens: dict[str, str]) -> dict:
    """Status and parsed reading of one record."""
    out = {"value_text": None, "status": None, "sensorId": None, "m1": None, "m2": None, "event_time": None}
    if value is None:
        out["status"] = "no_payload"
        return out
    text = value.decode("utf-8", "replace")
    out["value_text"] = text
    if text and not text.strip(","):
        out["status"] = "no_payload"
        return out
    token = text.split(",", 1)[0]
    sid = tokens.get(token)
    out["sensorId"] = sid
    if sid is None:
        out["status"] = "unknown_sensor"
        return out
    parts = fields(text)
    if len(parts) != FIELD_COUNT[topic]:
        out["status"] = "bad_arity"
        return out
    m1 = jvm_number(parts[1])
    m2 = jvm_number(parts[2]) if topic == "temperature_humidity" else 0.0
    if m1 is None or m2 is None:
        out["status"] = "bad_number"
        return out
    if topic != "temperature_humidity":
        t = payload_time(parts[2])
        if t is None:
            out["status"] = "bad_timestamp"
            return out
        out["event_time"] = t
        out["m1"] = m1
    else:
        out["m1"], out["m2"] = m1, m2
    out["status"] = "ok"
    return out


def labelled_rows(tables: str) -> list[dict]:
    """Every stored record labelled, as plain dicts (topic, partition, offset, timestamp, status, ...)."""
    import pyarrow.parquet as pq

    tokens = {r["token"]: r["sensorId"] for r in pq.read_table(f"{tables}/sensor_ids.parquet").to_pylist()}
    out = []
    for r in pq.read_table(f"{tables}/feed_records.parquet").to_pylist():
        o = label(r["value"], r["topic"], tokens)
        o.update(topic=r["topic"], partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"], value=r["value"], token=None)
        if o["value_text"] is not None:
            o["token"] = o["value_text"].split(",", 1)[0]
        out.append(o)
    return out


def flat_registry(tables: str) -> list[dict]:
    import pyarrow.parquet as pq

    rows = []
    for doc in pq.read_table(f"{tables}/zone_registry.parquet").to_pylist():
        for z in doc["zonas"]:
            for s in z["sensores"] or []:
                rows.append(
                    dict(
                        zoneCode=z["id"],
                        zoneId=z["nombre"],
                        sensorCode=s["id"],
                        sensorId=s["nombre"],
                        sensorLatitude=s["latitud"],
                        sensorLongitude=s["longitud"],
                        sensorType=s["tipo"],
                    )
                )
    return rows


def mean(values: list[float]) -> float:
    if any(math.isnan(v) for v in values):
        return math.nan
    if math.inf in values and -math.inf in values:
        return math.nan
    if math.inf in values:
        return math.inf
    if -math.inf in values:
        return -math.inf
    return math.fsum(values) / len(values)


def hour_start(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) and math.isinf(a):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
