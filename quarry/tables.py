"""Access to the input tables of a data folder (one Parquet dataset per table), and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_folder


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir`` as stored; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching table ``name`` whether it is one file or a folder of part files;
    the streaming file source needs a glob or a folder, not a file path."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as compressed Parquet to the shared checkpoint folder and read again.

    Later steps read it instead of computing it anew, also after executors were lost.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
