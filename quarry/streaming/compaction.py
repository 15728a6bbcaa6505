"""A sink for changing totals whose size follows the number of keys, not that of batches.

Each micro-batch adds a run, a folder with the rows that changed, named for the batches it
covers.  Once a run is no larger than all newer ones together, it is merged with them.  So
each run outweighs the newer ones together: all runs take less than twice the space of the
largest, there are few of them, and each row is rewritten a few times only.

A run counts once Spark has marked it as finished, and replaces the runs it covers.  A crash
while merging leaves an unfinished folder that nobody reads; the runs it was made from are
removed one batch after the merge, so readers that had begun can end.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class Run(NamedTuple):
    first: int  # batches covered
    last: int
    size: int   # bytes

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}"


def _hadoop(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def runs(spark: SparkSession, folder: str) -> tuple[list[Run], list[Run]]:
    """The finished runs that readers follow, oldest first, and those that wider ones replace."""
    path, files = _hadoop(spark, folder)
    found = []
    for status in files.listStatus(path) if files.exists(path) else []:
        if files.exists(_hadoop(spark, f"{folder}/{status.getPath().getName()}/_SUCCESS")[0]):
            first, last = map(int, status.getPath().getName().split("-"))
            found.append(Run(first, last, files.getContentSummary(status.getPath()).getLength()))
    live: list[Run] = []
    replaced = []
    for run in sorted(found, key=lambda r: (r.first, -r.last)):
        (replaced if live and run.last <= live[-1].last else live).append(run)
    return live, replaced


def newest_rows(spark: SparkSession, folder: str, keys: tuple[str, ...], among: list[Run] | None = None) -> DataFrame:
    """The row written last for each value of ``keys``, where null equals null."""
    among = among or runs(spark, folder)[0]
    if not among:
        raise FileNotFoundError(f"no batch was finished in {folder}")
    rows = reduce(DataFrame.unionByName, (spark.read.parquet(f"{folder}/{r.name}").withColumn("_run", F.lit(r.last)) for r in among))
    names = [c for c in rows.columns if c != "_run"]
    newest = F.max_by(F.struct(*(c for c in names if c not in keys)), "_run").alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_row.*").select(*names)


def start_compacted(totals: DataFrame, sink_folder: str, checkpoint: str, keys: tuple[str, ...] = ("word",),
                    trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Start writing the rows of ``totals`` that change, one for each value of ``keys``.

    ``newest_rows`` reads them back.  Only runs written since this start are removed; those
    that an earlier start left behind are listed by ``runs`` and may be deleted by hand.
    """
    written: set[str] = set()
    retired: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"{batch_id}-{batch_id}"
        batch.write.mode("overwrite").parquet(f"{sink_folder}/{own}")
        written.add(own)
        while retired:
            path, files = _hadoop(spark, f"{sink_folder}/{retired.pop()}")
            files.delete(path, True)
        newest = own
        while True:  # merged rows can take more bytes than before, and then outweigh the next run too
            live, _ = runs(spark, sink_folder)
            outweighed = [i for i, run in enumerate(live[:-1]) if run.size <= sum(r.size for r in live[i + 1:])]
            if live[-1].name != newest or not outweighed:
                return
            merged = live[outweighed[0]:]
            newest = f"{merged[0].first}-{batch_id}"
            newest_rows(spark, sink_folder, keys, merged).write.mode("overwrite").parquet(f"{sink_folder}/{newest}")
            retired.extend(r.name for r in merged if r.name in written)
            written.add(newest)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
