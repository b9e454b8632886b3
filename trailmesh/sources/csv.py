"""Read and write headerless, positional CSV files of GPS fixes and POIs.

LF is the only line separator, and a trailing CR is ignored. The non-validating readers convert
empty, missing and unparseable fields to null and ignore extra fields. The validating readers also
return a validation status and the raw text for each line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trailmesh.functions.temporal import TIME_FORMAT
from trailmesh.functions.text import (
    is_blank,
    once,
    parse_double,
    parse_id,
    parse_number,
    parse_time,
    strip_trailing_cr,
)
from trailmesh.sources import schemas

# Fields containing a comma or quote are double-quoted, with quotes escaped as \". Readers and
# writers share this dialect, so one job's output can be the next job's input.
QUOTING = {"quote": '"', "escape": "\\"}
WRITE_OPTIONS = QUOTING | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}
# The parser fails the whole task on a malformed line with more fields than `maxColumns`.
READ_OPTIONS = QUOTING | {
    "lineSep": "\n",
    "maxColumns": "1000000",
    "timestampNTZFormat": TIME_FORMAT,
}
# Fixes have no text fields. Disable quoting so a stray quote cannot hide the delimiters after it.
FIX_OPTIONS = READ_OPTIONS | {"quote": ""}

# The CSV parser only splits lines into strings. All readers then cast them with the `functions.text` parsers.
FIX_FIELDS = "tid STRING, oid STRING, lon STRING, lat STRING, ts STRING"
POI_FIELDS = "id STRING, tags STRING, lon STRING, lat STRING"

OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_fixes(spark: SparkSession, path: str, parse_times: bool = True) -> DataFrame:
    """Read ``tid,oid,lon,lat,ts`` records. If `parse_times` is false, ``ts`` remains a string."""
    return _cast_fix_fields(
        spark.read.schema(FIX_FIELDS).options(**FIX_OPTIONS).csv(path), parse_times
    )


def parse_fixes(lines: DataFrame, parse_times: bool = True) -> DataFrame:
    """Parse fixes from a ``raw_line`` column using the same rules as `read_fixes`."""
    records = lines.select(
        once(F.from_csv("raw_line", FIX_FIELDS, FIX_OPTIONS)).alias("record")
    )
    return _cast_fix_fields(records.select("record.*"), parse_times)


def _cast_fix_fields(raw_df: DataFrame, parse_times: bool) -> DataFrame:
    ts = once(parse_time("ts")) if parse_times else _clean_last_field("ts")
    # Parse coordinates first so spatial filters can drop rows before timestamp parsing, the most expensive step.
    typed_df = _parse_coordinates(raw_df).withColumns(
        {"tid": parse_id("tid"), "oid": parse_id("oid"), "ts": ts}
    )
    return typed_df.select(*schemas.FIX_COLUMNS)


def _parse_coordinates(raw_df: DataFrame) -> DataFrame:
    coordinates = F.inline(
        F.array(
            F.struct(parse_double("lon").alias("lon"), parse_double("lat").alias("lat"))
        )
    )
    return raw_df.select(
        *(name for name in raw_df.columns if name not in ("lon", "lat")), coordinates
    )


def read_pois(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """Read ``id,tags,lon,lat`` records. Pass ``escape='"'`` for files that escape quotes by doubling them."""
    raw_df = (
        spark.read.schema(POI_FIELDS)
        .options(**READ_OPTIONS | {"escape": escape})
        .csv(path)
    )
    pois = _parse_coordinates(raw_df).withColumn("id", parse_id("id"))
    ends_after_tags = F.expr("lon IS NULL AND lat IS NULL")
    return pois.withColumn(
        "tags",
        F.when(ends_after_tags, _clean_last_field("tags")).otherwise(F.col("tags")),
    )


def _clean_last_field(name: str) -> Column:
    return F.nullif(strip_trailing_cr(name), F.lit(""))


def read_validated_fixes(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each non-blank line as a fix with ``status`` and ``raw_line`` columns, in batch or streaming mode."""
    # With every field declared as a string, only a wrong field count makes a line malformed.
    raw_df = (
        reader.schema(f"{FIX_FIELDS}, malformed STRING")
        .options(**FIX_OPTIONS, columnNameOfCorruptRecord="malformed")
        .csv(path)
    )
    raw_line = F.coalesce(
        "malformed", F.array_join(F.array(*schemas.FIX_COLUMNS), ",", "")
    )
    raw_df = raw_df.withColumn("raw_line", raw_line).withColumn(
        "raw_line", strip_trailing_cr("raw_line")
    )
    return _validate_fields(
        raw_df,
        tid=parse_id,
        oid=parse_id,
        lon=parse_number,
        lat=parse_number,
        ts=parse_time,
    )


def read_validated_pois(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line as a POI with ``status`` and ``raw_line`` columns. Tags may be null."""
    # CSV unquoting loses the raw line, so read the file as text first and then parse it as CSV.
    lines = spark.read.text(path, lineSep="\n").select(
        strip_trailing_cr("value").alias("raw_line")
    )
    record = F.from_csv(
        "raw_line",
        f"{POI_FIELDS}, malformed STRING",
        READ_OPTIONS | {"columnNameOfCorruptRecord": "malformed"},
    )
    records = lines.where(~is_blank("raw_line")).withColumn("record", once(record))
    return _validate_fields(
        records.select("record.*", "raw_line"),
        id=parse_id,
        lon=parse_number,
        lat=parse_number,
    )


def _validate_fields(df: DataFrame, **parsers: Callable[[str], Column]) -> DataFrame:
    """Parse the required columns with `parsers` and replace ``malformed`` with a validation ``status``."""
    parsed_df = df.withColumn(
        "parsed",
        once(F.struct(*[parse(name).alias(name) for name, parse in parsers.items()])),
    )
    typed_df = parsed_df.withColumns(
        {name: F.col(f"parsed.{name}") for name in parsers}
    )
    has_null_field = F.expr(" OR ".join(f"{name} IS NULL" for name in parsers))
    status = (
        F.when(F.isnotnull("malformed"), FIELD_COUNT)
        .when(has_null_field, BAD_VALUE)
        .otherwise(OK)
    )
    return typed_df.withColumn("status", status).drop("malformed", "parsed")


def to_csv_line(*columns: str) -> Column:
    """Serialize `columns` as a CSV line in the same format as `write_csv`."""
    return F.to_csv(F.struct(*columns), WRITE_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with headerless CSV. Sort order is preserved across the numbered part files."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
