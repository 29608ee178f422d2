"""Declared schemas of the input tables.

Reading with a declared schema pins every type at ingest, so a file that drifts
(a column written as text, a missing column) fails or yields NULLs predictably instead
of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

from agroclima.config import MEASURES, MONTH_COLUMNS, SOIL_MEASURES

WEATHER_OBS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("elvt", T.DoubleType()),
        T.StructField("yr", T.IntegerType()),
        T.StructField("mo", T.IntegerType()),
        T.StructField("da", T.IntegerType()),
        T.StructField("hr", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("received_at", T.TimestampType()),
    ]
)

STATION_REGISTRY = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elvt", T.DoubleType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

RADIATION_LOOKUP = T.StructType(
    [T.StructField("latitude", T.DoubleType())]
    + [T.StructField(m, T.DoubleType()) for m in MONTH_COLUMNS]
)

SOIL_LAB = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lab_batch", T.StringType()),
        T.StructField("farm_code", T.StringType()),
        T.StructField("depth_cm", T.IntegerType()),
        T.StructField("collected_on", T.DateType()),
        *[T.StructField(m, T.StringType()) for m in SOIL_MEASURES],
    ]
)

# Nutrient columns are matched by name whatever their order or case; this is the
# canonical layout after matching.
NUTRIENT_LAB = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("farm_code", T.StringType()),
        T.StructField("sampled_on", T.DateType()),
        T.StructField("P", T.StringType()),
        T.StructField("N", T.StringType()),
        T.StructField("K", T.StringType()),
        T.StructField("Mg", T.StringType()),
        T.StructField("Ca", T.StringType()),
        T.StructField("expert_class", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "weather_obs": WEATHER_OBS,
    "station_registry": STATION_REGISTRY,
    "radiation_lookup": RADIATION_LOOKUP,
    "soil_lab": SOIL_LAB,
    "nutrient_lab": NUTRIENT_LAB,
}
