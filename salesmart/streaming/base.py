"""The file source and base class shared by the streaming jobs."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.schemas import INPUT_SCHEMAS
from salesmart.sources.folders import find_paths
from salesmart.sources.sheets import check_schemas
from salesmart.sources.stored_tables import StoredTable


class MissingState(RuntimeError):
    """Raised when batches committed in a stream's checkpoint are missing from its stored tables."""


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    By default a micro-batch includes all pending files, as a backlog is cheapest to process at once.
    """
    check_schemas(spark, data_dir, [table_name])
    # Spark would otherwise ignore files that are a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Using a glob allows the path to be either a single file or a folder.
    return reader.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in `folder` from a stream.

    On restart, Spark replays the uncommitted batch with the same id, and stored tables skip any
    batch they have already committed. Together these give exactly-once semantics. There is no
    watermark, because a row that is a year late must still correct the totals.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job, for example with `processingTime="5 minutes"`."""
        self._require_state()
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return writer.foreachBatch(self.apply).trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _require_state(self) -> None:
        """Raise if a table is behind the checkpoint, as Spark would never replay the lost rows."""
        commits = find_paths(self.spark, self.folder, "progress/commits/[0-9]*")
        last_commit = max(
            (int(posixpath.basename(path)) for path in commits), default=-1
        )
        for table in vars(self).values():
            if isinstance(table, StoredTable) and table.next_batch() <= last_commit:
                raise MissingState(
                    f"{table.path} lacks batch {last_commit}. Restore it, or start in a new folder."
                )
