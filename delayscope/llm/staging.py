"""Written intermediate tables, so that a step is computed once and survives a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.session import run_folder

_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Executors and their Python workers each hold whole batches, which have 10,000 texts otherwise.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new folder under the cluster's shared folder, and read from there.

    The shuffle files of the step are freed as soon as it is written, since
    nothing reads them again.  The tables stay until the shared folder is
    cleared, because frames that read them may be used later.
    """
    return _written(df, run_folder(df.sparkSession, name))


class Workspace:
    """A new folder for tables that only one step needs, which ``clear`` removes with all it holds."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder = spark, run_folder(spark, name)

    def settled(self, df: DataFrame, name: str) -> DataFrame:
        return _written(df, f"{self._folder}/{name}", "zstd")

    def clear(self) -> None:
        """Call this once all that was made from the tables is written."""
        context = self._spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, path: str, codec: str = "snappy") -> DataFrame:
    spark = df.sparkSession
    before = {key: spark.conf.get(key, None) for key in _WHILE_WRITING}
    for key, value in _WHILE_WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path, compression=codec)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
