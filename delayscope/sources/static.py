"""Static GTFS schedule files (header CSV, every column text)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.schemas import ROUTE_NAME_COLUMNS

# The schedule files a GTFS static folder may hold, by table name.
SCHEDULE_FILES = ["agency", "routes", "stops", "trips", "stop_times", "calendar"]

DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _has_fields_across_lines(spark: SparkSession, path: str) -> bool:
    """Whether any line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a header CSV with every column as text; ``None`` when the path is absent.

    Quotes are escaped by doubling (``"a ""b"", c"``), quoted fields may span
    lines, no type is inferred (``007`` stays ``007``) and a leading byte-order
    mark is dropped.  Absence is detected through Spark's reader, so it works
    the same on any file system.

    A file is read in parts by several tasks unless a quoted field does span lines,
    which a first look at the quotes of each line finds out.
    """
    try:
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", _has_fields_across_lines(spark, path))
            .option("inferSchema", False)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_schedule_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every schedule file present in a GTFS static folder (``<name>.txt``), by name."""
    tables = {}
    for name in SCHEDULE_FILES:
        df = read_schedule_csv(spark, f"{folder.rstrip('/')}/{name}.txt")
        if df is not None:
            tables[name] = df
    return tables


def load_routes(spark: SparkSession, path: str) -> DataFrame | None:
    """The three route columns of a routes file, or ``None`` without one."""
    df = read_schedule_csv(spark, path)
    return None if df is None else df.select(*[F.col(c).cast("string") for c in ROUTE_NAME_COLUMNS])


def typed_stops(stops: DataFrame) -> DataFrame:
    """Stops with numeric coordinates: one row per distinct stops row.

    Coordinates are trimmed text read as decimal numbers; empty or unreadable text,
    words such as ``NaN`` included, is NULL and ``0`` stays 0.0.  ``location_type`` becomes an integer.
    """
    def number(c):
        text = F.trim(F.col(c))
        value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    return stops.distinct().select(
        "stop_id", "stop_name",
        number("stop_lat").alias("stop_lat"),
        number("stop_lon").alias("stop_lon"),
        F.trim(F.col("location_type")).try_cast("int").alias("location_type"),
        "parent_station",
    )


def stop_coordinates(stops: DataFrame) -> DataFrame:
    """(stop_id, lat, lon) for stops with readable coordinates; exact repeats once.

    The coordinates are kept as exact decimals so grid cells computed from
    them have no binary rounding at cell edges.
    """
    def number(c):
        return F.trim(F.col(c)).try_cast("decimal(20,10)")

    return (
        stops.select("stop_id", number("stop_lat").alias("lat"), number("stop_lon").alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .distinct()
    )
