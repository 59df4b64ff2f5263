"""The plant registry file: one plant per line,
``location, plant_id, panel_number, message_period_ms``.

Lines come from hand-edited files: blanks and tabs around fields, a trailing
comma, a trailing CR, comments, headers and malformed lines.  Parsing is pure
column expressions, so a registry of any size parses in parallel, and every
line gives exactly one row: typed values, or nulls and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _trim_blanks(c):
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def parse_plant_lines(lines: DataFrame) -> DataFrame:
    """Typed plant rows from ``(line_id, line)``, one per line.

    Valid lines carry location_name, plant_id, panel_number (zero and negative
    counts are valid), message_period_ms (above 0) and a null error; other
    lines carry nulls and the reason they were rejected.
    """
    stripped = F.regexp_replace(F.col("line"), r"[\r\n \t]+\z", "")
    no_comma = F.regexp_replace(stripped, r",\z", "")
    parts = F.split(no_comma, ",", -1)
    loc = _trim_blanks(F.try_element_at(parts, F.lit(1)))
    plant = _trim_blanks(F.try_element_at(parts, F.lit(2)))
    panels_txt = _trim_blanks(F.try_element_at(parts, F.lit(3)))
    period_txt = _trim_blanks(F.try_element_at(parts, F.lit(4)))
    panels = F.when(panels_txt.rlike(r"^-?[0-9]+\z"), panels_txt.try_cast("int"))
    period = F.when(period_txt.rlike(r"^[0-9]+\z"), period_txt.try_cast("bigint"))

    error = (
        F.when(F.size(parts) != 4, F.lit("expected 4 fields"))
        .when(loc == "", F.lit("empty location"))
        .when(plant == "", F.lit("empty plant_id"))
        .when(panels.isNull(), F.lit("panel_number is not an INT"))
        .when(period.isNull(), F.lit("message_period_ms is not a BIGINT"))
        .when(period <= 0, F.lit("message_period_ms is not positive"))
    )
    parsed = lines.select(
        "line_id",
        F.when(F.size(parts) == 4, loc).alias("_loc"),
        F.when(F.size(parts) == 4, plant).alias("_plant"),
        F.when(F.size(parts) == 4, panels).alias("_panels"),
        F.when(F.size(parts) == 4, period).alias("_period"),
        error.alias("error"),
    )
    ok = F.col("error").isNull()
    return parsed.select(
        "line_id",
        F.when(ok, F.col("_loc")).alias("location_name"),
        F.when(ok, F.col("_plant")).alias("plant_id"),
        F.when(ok, F.col("_panels")).alias("panel_number"),
        F.when(ok, F.col("_period")).alias("message_period_ms"),
        "error",
    )


def valid_plants(plants: DataFrame) -> DataFrame:
    """Only the lines that parsed."""
    return plants.where(F.col("error").isNull()).drop("error")
