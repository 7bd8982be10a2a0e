"""A Spark data source for folders of ``.tgz`` usage archives.

After ``register_archive_format(spark)``, ``spark.read.format("usage_archives").load(folder)`` gives the
lines of every archive as ``archives.archive_lines`` does, ready for ``archive_records`` and
``archive_rejects``. Each archive is a partition of its own and is read as a stream from its file, so that
its size is not limited by memory. The folder is an absolute path or a URI that pyarrow can open, such as
``hdfs://`` or ``s3://``.

``spark.readStream`` reads archives as they land. An offset is the modification time and name of the last
archive read. An archive is left for a later batch until it has been unchanged for ``settleSeconds``
(10 by default), so that one landing at the same moment under an earlier name is not passed over. Archives
must keep the time at which they land as their modification time.
"""

import sys
import time

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from cellscope.sources.archives import ARCHIVE_LINE_SCHEMA, line_batches

FORMAT = "usage_archives"

# As in ``archives``: executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArchiveFile(InputPartition):
    def __init__(self, path: str, name: str):
        self.path, self.name = path, name


class _ArchiveFolder:
    """Lists and reads the archives of a folder."""

    def __init__(self, options):
        if "path" not in options:
            raise ValueError("name the folder of archives in load()")
        self.folder = options["path"]
        self.settle_seconds = float(options.get("settleSeconds", "10"))

    def _filesystem(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.folder)

    def archives(self):
        """(modification time, name, path) of every archive, the oldest first."""
        from pyarrow import fs

        files, folder = self._filesystem()
        found = files.get_file_info(fs.FileSelector(folder))
        return sorted((f.mtime_ns, f.base_name, f.path) for f in found if f.is_file and f.base_name.endswith(".tgz"))

    def read(self, partition):
        import pyarrow as pa

        if partition is None:  # Spark asks for one partition of an empty folder.
            return
        files, _ = self._filesystem()
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_()]
        names = ["archive_name", "member_name", "line_no", "value", "is_text"]
        # The archive is decompressed by tarfile, not by pyarrow, whatever its name ends in.
        with files.open_input_stream(partition.path, compression=None) as file:
            for rows in line_batches([(partition.name, file)]):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


class ArchiveReader(_ArchiveFolder, DataSourceReader):
    def partitions(self):
        return [ArchiveFile(path, name) for _, name, path in self.archives()]


class ArchiveStreamReader(_ArchiveFolder, DataSourceStreamReader):
    def initialOffset(self):
        return {"time": -1, "name": ""}

    def latestOffset(self):
        settled = time.time_ns() - int(self.settle_seconds * 1e9)
        ready = [(at, name) for at, name, _ in self.archives() if at <= settled]
        return dict(zip(("time", "name"), ready[-1])) if ready else {"time": -1, "name": ""}

    def partitions(self, start, end):
        first, last = ((o["time"], o["name"]) for o in (start, end))
        return [ArchiveFile(path, name) for at, name, path in self.archives() if first < (at, name) <= last]


class ArchiveSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return ARCHIVE_LINE_SCHEMA

    def reader(self, schema):
        return ArchiveReader(self.options)

    def streamReader(self, schema):
        return ArchiveStreamReader(self.options)


def register_archive_format(spark: SparkSession) -> None:
    """Let ``spark`` read the format ``usage_archives``."""
    spark.dataSource.register(ArchiveSource)
