"""Small helpers shared by the tests."""

import math

from pyspark.sql import types as T

READING_SCHEMA = "seq long, id string, timestamp long, temperature double"

# The sensor sample: eight readings, epoch seconds.
SENSOR_SAMPLE = [
    ("sensor_1", 1547718199, 35.80018327300259),
    ("sensor_6", 1547718201, 15.402984393403084),
    ("sensor_7", 1547718202, 6.720945201171228),
    ("sensor_10", 1547718205, 38.101067604893444),
    ("sensor_1", 1547718206, 35.1),
    ("sensor_1", 1547718207, 35.6),
    ("sensor_1", 1547718208, 35.0),
    ("sensor_1", 1547718209, 36.1),
]

# Boundary readings: an exact 10-degree change, equal values, a fall that cancels a timer.
BOUNDARY_SAMPLE = [
    ("a", 100, 20.0), ("a", 101, 30.0), ("a", 102, 30.0), ("a", 104, 32.0),
    ("a", 106, 31.5), ("a", 107, 42.0), ("a", 110, 42.5),
]


def readings(spark, rows, received=False):
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, READING_SCHEMA)


def lines(spark, values, schema="line_id long, value string"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], schema)


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted(tuple(norm(v) for v in r) for r in sel.collect())


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


TIMESTAMP = T.TimestampType()
