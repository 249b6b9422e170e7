"""Harness for replaying archived data through a job."""

from pyspark.sql import DataFrame, SparkSession

from logsieve.functions.times import QUARTER_HOUR
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.scratch import create_scratch_folder
from logsieve.sources.archive import Archive
from logsieve.sources.deliveries import Deliveries
from logsieve.sources.line_files import LogFiles
from logsieve.sources.tables import AppendTable
from logsieve.sources.topics import FolderTopic
from logsieve.streaming.consumers import AlertConsumer
from logsieve.streaming.live import LiveWindows
from logsieve.streaming.runtime import StreamOptions


class ReplayHarness:
    """Provides a job with the archived table ``source`` as input and a new scratch folder for all its output."""

    def __init__(self, spark: SparkSession, data_dir: str, source: str) -> None:
        self.spark = spark
        self.archive = Archive(spark, data_dir)
        self.folder = create_scratch_folder(spark, "rehearsal")
        self._source = source

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path(name))

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(name))

    def records(self) -> DataFrame:
        return self.archive.table(self._source)

    def stream(self) -> DataFrame:
        """Read the source table as a stream with all records available from the start."""
        return self.archive.stream(self._source)

    def deliveries(self, period: int = QUARTER_HOUR) -> Deliveries:
        return Deliveries(self.records(), self.path("deliveries"), period)

    def options(self, once: bool = True) -> StreamOptions:
        """Return stream options that reuse the same checkpoint across restarts.

        The state store and partition count come from the session configuration.
        """
        return StreamOptions(self.path("checkpoint"), once)

    def live(
        self,
        records_df: DataFrame,
        watermark_policy: WatermarkPolicy = WatermarkPolicy(),
        once: bool = True,
    ) -> LiveWindows:
        return LiveWindows(
            records_df, self.table("quarantine"), self.options(once), watermark_policy
        )

    def follower(self, records_df: DataFrame) -> LiveWindows:
        """Return streaming windows for a secondary job that relies on the scoring job to quarantine invalid records."""
        return LiveWindows(records_df, None, self.options())

    def consumer(self, records_df: DataFrame) -> AlertConsumer:
        return AlertConsumer(records_df, self.table("quarantine"), self.options())

    def log_files(self, with_sidecars: bool = True) -> LogFiles:
        """Restore the archived log files as plain text without line numbers."""
        files = LogFiles(self.spark, self.path("files"))
        lines_df = self.archive.table("log_file_lines")
        sidecars_df = self.archive.table("label_file_lines") if with_sidecars else None
        files.write(lines_df, sidecars_df)
        return files
