"""Progress tracking for a streaming file source, based on its checkpoint."""

import json
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from vitalstream.storage.files import Location


class FileSourceProgress:
    """Tracks which source files a stream has consumed and which are still pending.

    Spark's checkpoint metadata log lists the files for each offset and is periodically compacted
    into a full list. Only new log files are read, and row counts use only Parquet footers.
    """

    def __init__(self, spark: SparkSession, source_dir: str, checkpoint: str):
        self._reader = spark.read.schema("record_id BIGINT").option(
            "ignoreMissingFiles", True
        )
        self._folder = source_dir
        self._lists = Location(spark, checkpoint) / "sources/0"
        self._offset = -1
        self._taken: set[str] = set()

    def waiting_records(self, offset: int) -> int:
        """Count the records in the source directory that were not yet consumed as of ``offset``."""
        files = self._advance(offset)
        return self._count(
            file for file in files if _uri_to_path(file) not in self._taken
        )

    def taken_records(self, offset: int) -> int:
        """Count the records consumed as of ``offset`` that are still in the source directory."""
        files = self._advance(offset)
        return self._count(file for file in files if _uri_to_path(file) in self._taken)

    def _advance(self, offset: int) -> list[str]:
        for log_offset in range(offset, self._offset, -1):
            compact_file = self._lists / f"{log_offset}.compact"
            is_compacted = compact_file.exists()
            _, *entries = (
                (compact_file if is_compacted else self._lists / str(log_offset))
                .read_text()
                .splitlines()
            )
            self._taken.update(
                _uri_to_path(json.loads(entry)["path"]) for entry in entries
            )
            if is_compacted:
                break
        self._offset = offset
        files = self._reader.parquet(self._folder).inputFiles()
        self._taken.intersection_update(map(_uri_to_path, files))
        return files

    def _count(self, files: Iterable[str]) -> int:
        paths = [unquote(file) for file in files]
        return self._reader.parquet(*paths).count() if paths else 0


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
