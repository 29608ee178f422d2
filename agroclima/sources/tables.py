"""Readers of the study's Parquet tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima import schemas
from agroclima.config import NUTRIENTS
from agroclima.sources.delimited import match_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_registry")


def read_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "radiation_lookup")


def read_soil(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "soil_lab")


def read_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nutrient export, matching nutrient columns by name in any order or case.

    The file's own header is consulted first (metadata only); the table is then read
    with the declared schema under the file's spellings and renamed to the canonical
    names ``N P K Ca Mg``.
    """
    path = table_path(data_dir, "nutrient_lab")
    present = spark.read.parquet(path).columns
    names = match_columns(present, NUTRIENTS)
    declared = schemas.NUTRIENT_LAB
    fields = []
    for f in declared.fields:
        src = names.get(f.name, f.name)
        fields.append(type(f)(src, f.dataType, f.nullable))
    raw = spark.read.schema(type(declared)(fields)).parquet(path)
    return raw.select(*[F.col(f.name).alias(d.name) for f, d in zip(fields, declared.fields)])
