"""Replay an archived stream as the source of a streaming job.

Archive files are unordered. Jobs that do not require ordering stream them in place and read only
new files on later runs. Jobs that do require ordering read a sorted copy of the columns they use.
Replaying that copy ends the stream, so those jobs reject an archive that has since gained files.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.ordered import range_partition
from streamtally.session import get_parallelism
from streamtally.sources.streams import Source, batch_bytes, stream_folder
from streamtally.sources.tables import InputTable
from streamtally.storage import TempLocation, Location, draft_beside, write_once

END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)
# Maximum file count for a sorted copy; larger archives produce larger files instead.
MAX_SORTED_FILES = 32_768


class ArchiveChanged(ValueError):
    """Raised when an archive has changed since its replay in a way the job cannot handle."""


@dataclass(frozen=True, kw_only=True)
class Archive(Source):
    """An archived source. ``rows`` is its batch DataFrame; ``files`` maps file paths to sizes."""

    rows: DataFrame
    files: dict[str, int]
    _copies: list[TempLocation] = field(default_factory=list)

    def sort_into(
        self, target: Location, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` and write the result as files that stream in arrival order.

        ``transform`` must preserve the ordering columns.
        """
        manifest = target.sibling("_archive.json")
        write_once(manifest, json.dumps(self.files).encode())
        if json.loads(manifest.read_bytes()) != self.files:
            raise ArchiveChanged(
                f"{self.table.name} has gained files since its replay, which has closed all "
                "windows; replay it into a new output, or follow its folder instead"
            )
        if target.exists() or target.sibling("_finished").exists():
            return
        spark = self.rows.sparkSession
        num_batches = sum(self.files.values()) / batch_bytes(spark)
        num_files = min(
            max(math.ceil(num_batches * get_parallelism(spark)), 1), MAX_SORTED_FILES
        )
        sort_col, tiebreak_col, *_ = self.table.arrival_order
        sort_keys = [
            F.unix_micros(sort_col) if self.table.arrival_time else F.col(sort_col),
            F.col(tiebreak_col),
        ]
        with draft_beside(target) as sorted_dir:
            range_partition(
                transform(self.rows), sort_keys, num_files, self.rows
            ).write.parquet(str(sorted_dir))
            # The file source processes files by modification time, oldest first.
            for index, name in enumerate(sorted_dir.names(), 1):
                (sorted_dir / name).set_modified(1000 * index)
            sorted_dir.rename(target)
        self._copies.append(sorted_dir)


@contextmanager
def open_archive(
    spark: SparkSession, table: InputTable, data_dir: str, folder: str
) -> Iterator[Archive]:
    """Yield the archive of ``table`` for a job that runs to completion within the context.

    File manifests are stored in ``folder``. Raises ``ArchiveChanged`` if a file's size has
    changed since an earlier run, because the stream would not reprocess that file.
    """
    location = Location(spark, table.path(data_dir))
    file_sizes = {
        name: size
        for name, size in location.file_sizes().items()
        if _is_data_file(name)
    }
    manifest_dir = Location(spark, folder)
    versions = [
        int(name.partition(".")[0])
        for name in manifest_dir.names()
        if name.endswith(".json")
    ]
    manifest = (
        json.loads((manifest_dir / f"{max(versions)}.json").read_bytes())
        if versions
        else {}
    )
    if modified_files := [
        name for name, size in manifest.items() if file_sizes.get(name, size) != size
    ]:
        raise ArchiveChanged(
            f"{location}{modified_files[0]} has changed since it was replayed"
        )
    if file_sizes.keys() - manifest.keys():
        write_once(
            manifest_dir / f"{len(versions)}.json",
            json.dumps(manifest | file_sizes).encode(),
        )

    # The file source accepts directories and globs, but not a plain path to a single file.
    source_path = (
        location if location.is_folder() else location.sibling(f"{{{location.name}}}")
    )
    archive = Archive(
        stream_folder(spark, table, str(source_path)).stream,
        table,
        disorder=timedelta(0),
        complete_until=END_OF_TIME,
        rows=table.read(spark, data_dir),
        files=file_sizes,
    )
    yield archive
    for sorted_dir in archive._copies:
        write_once(sorted_dir.sibling("_finished"), b"")
        sorted_dir.discard()


def _is_data_file(path: str) -> bool:
    return not any(part.startswith(("_", ".")) for part in path.split("/"))
