"""Fixed record schemas.  Nothing is ever inferred from data."""

from pyspark.sql import types as T

SENSOR_FIELDS = [
    T.StructField("ts_ms", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("panel_id", T.StringType()),
    T.StructField("plant_id", T.StringType()),
    T.StructField("panel_voltage", T.DoubleType()),
    T.StructField("panel_current", T.DoubleType()),
    T.StructField("panel_temperature", T.DoubleType()),
]
SENSOR = T.StructType(SENSOR_FIELDS)

WEATHER_FIELDS = [
    T.StructField("ts_ms", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("location_temperature", T.FloatType()),
    T.StructField("location_humidity", T.IntegerType()),
    T.StructField("location_pressure", T.IntegerType()),
    T.StructField("location_cloudiness", T.IntegerType()),
]
WEATHER = T.StructType(WEATHER_FIELDS)

# The four weather measures, in record order.
WEATHER_MEASURES = [
    "location_temperature",
    "location_humidity",
    "location_pressure",
    "location_cloudiness",
]

# The seven fields that make up a reading's payload.
SENSOR_PAYLOAD = [f.name for f in SENSOR_FIELDS]
# The six fields that make up a weather record.
WEATHER_RECORD = [f.name for f in WEATHER_FIELDS]

# Stored history of the sensor topic.
PANEL_READINGS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
    ]
    + SENSOR_FIELDS
)

# Stored history of the weather topic.
WEATHER_OBS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
    ]
    + WEATHER_FIELDS
)

# The joined record: reading plus the four weather measures.
ENRICHED = T.StructType(
    [
        T.StructField("panel_id", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("location_temperature", T.FloatType()),
        T.StructField("location_humidity", T.IntegerType()),
        T.StructField("location_pressure", T.IntegerType()),
        T.StructField("location_cloudiness", T.IntegerType()),
        T.StructField("panel_voltage", T.DoubleType()),
        T.StructField("panel_current", T.DoubleType()),
        T.StructField("panel_temperature", T.DoubleType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# One record of the keyed log.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

# Raw poll log of the weather service.
WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_location", T.StringType()),
        T.StructField("fetched_ms", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The poller's own log: what was asked when, and the answer.
WEATHER_POLLS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_location", T.StringType()),
        T.StructField("request_ms", T.LongType()),
        T.StructField("fetched_ms", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Raw lines of the plant registry file.
PLANT_LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

# A parsed registry line.
PLANT = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("panel_number", T.IntegerType()),
        T.StructField("message_period_ms", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)
