"""Records and responses read by plain Python, one at a time."""

from __future__ import annotations

import json

import numpy as np

from solweave import schemas

WHOLE = {"ts_ms": 2**63, "location_humidity": 2**31, "location_pressure": 2**31, "location_cloudiness": 2**31}
TEXTS = ("location", "location_name", "panel_id", "plant_id")


def _no_constant(name):
    raise ValueError(name)


def parsed(text):
    """A JSON value, or None."""
    try:
        return json.loads(text, parse_constant=_no_constant)
    except (TypeError, ValueError):
        return None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def as_field(name, v):
    """A value as the type of its field; a ValueError if it has another."""
    if name in TEXTS:
        if isinstance(v, str):
            return v
    elif is_number(v):
        if name not in WHOLE:
            return float(np.float32(v)) if name == "location_temperature" else float(v)
        if v == int(v) and -WHOLE[name] <= v < WHOLE[name]:
            return int(v)
    raise ValueError(name)


def record(topic, value):
    """The fields of a log record, or None if it can't be decoded."""
    fields = schemas.SENSOR_PAYLOAD if topic == "sensors" else schemas.WEATHER_RECORD
    try:
        found = parsed(bytes(value).decode("utf-8"))
        if isinstance(found, dict):
            default = {m: 0 for m in schemas.WEATHER_MEASURES}
            return tuple(default.get(f) if found.get(f) is None else as_field(f, found[f]) for f in fields)
    except (TypeError, ValueError):
        pass
    return None


def response(status, body):
    """The name and measures in a weather response, or None."""
    try:
        place = parsed(body)["list"][0]
        found = [place["name"], place["main"]["temp"], place["main"]["humidity"], place["main"]["pressure"], place["clouds"]["all"]]
        return tuple(map(as_field, schemas.WEATHER_RECORD[1:], found)) if 200 <= status <= 299 else None
    except (TypeError, ValueError, KeyError, IndexError):
        return None
