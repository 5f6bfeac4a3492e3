"""Yearly CSV files whose headers differ.

Each file states its columns in its header, in any order.  Files with the same header
are read together, by the declared schema in that order.  Text comes back as written:
an empty field is null and ``""`` is an empty text, quotes are doubled, and line breaks
may stand within quotes, so one task reads a whole file.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from podium.sources.derived import path_exists

_BROKEN = "broken line"
#: Stands for "" while a file is read, as Spark would take both for null.
_EMPTY = "\0"
_FORMAT = {"header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "emptyValue": _EMPTY,
           "maxCharsPerColumn": -1, "recursiveFileLookup": True}


class Seasons(NamedTuple):
    """Rows with their season; lines that don't fit their header (season, line); rows and lines of every year asked for."""

    rows: DataFrame
    broken: DataFrame
    report: DataFrame


def _value(field: StructField, header: tuple[str, ...]) -> Column:
    if field.name not in header:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(f"`{field.name}`")
    return (F.when(value == _EMPTY, "").otherwise(value) if field.dataType == StringType() else value).alias(field.name)


def read_seasons(spark: SparkSession, folder: str, years: Iterable[int], schema: StructType, out: str, name: str = "{}.csv") -> Seasons:
    """Read the files of ``years`` below ``folder``; a year without a file is skipped.

    ``name`` says what the file, or folder of files, of a year is called.  Columns that a
    file lacks are null, those that ``schema`` lacks are left out.  The parsed rows are
    written to the new folder ``out`` once and read from there.  The report has season, rows and
    broken, both null for a year without a file.  Raises FileNotFoundError if no year has one.
    """
    years = sorted(set(years))
    paths = {year: f"{folder.rstrip('/')}/{name.format(year)}" for year in years}
    found = [year for year in years if path_exists(spark, paths[year])]
    if years and not found:
        raise FileNotFoundError(f"no file for any of the years {years[0]} to {years[-1]} in {folder}")
    layouts = defaultdict(list)
    for year in found:
        header = spark.read.options(**_FORMAT).csv(paths[year]).columns
        layouts[tuple(header)].append(year)

    types = {field.name: field for field in schema}
    parts = [spark.createDataFrame([], StructType([StructField("season", IntegerType()), *schema, StructField(_BROKEN, StringType())]))]
    for header, of in layouts.items():
        columns = StructType([*(types.get(column, StructField(column, StringType())) for column in header), StructField(_BROKEN, StringType())])
        reader = spark.read.schema(columns).options(**_FORMAT, mode="PERMISSIVE", columnNameOfCorruptRecord=_BROKEN)
        # Spark gives paths in the form of URLs
        year = reduce(lambda rest, y: F.when(F.col("_metadata.file_path").contains(f"/{name.format(y)}"), y).otherwise(rest), of, F.lit(None))
        rows = reader.csv([paths[y] for y in of])
        parts.append(rows.select(year.cast("int").alias("season"), *(_value(field, header) for field in schema), F.col(f"`{_BROKEN}`")))
    reduce(DataFrame.unionByName, parts).write.parquet(out)
    parsed = spark.read.parquet(out)
    broken = F.col(f"`{_BROKEN}`")
    report = parsed.groupBy("season").agg(F.count_if(broken.isNull()).alias("rows"), F.count_if(broken.isNotNull()).alias("broken"))
    asked = spark.createDataFrame([(year,) for year in years], "season int")
    return Seasons(
        parsed.where(broken.isNull()).drop(_BROKEN),
        parsed.where(broken.isNotNull()).select("season", broken.alias("line")),
        asked.join(report, "season", "left"),
    )
