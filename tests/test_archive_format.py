"""Usage archives read as a Spark data source, in batches and as they land. Archives are made up for the tests."""

import io
import os
import tarfile

from cellscope.schemas import USAGE_HEADER
from cellscope.sources.archive_format import register_archive_format


def put_archive(folder, name, subscribers, landed):
    text = "\n".join([USAGE_HEADER, *(",".join(["r"] * 7 + [s] + ["x"] * 28) for s in subscribers), "short,line", ""]).encode()
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for member in ("part.csv", "README.txt"):
            info = tarfile.TarInfo(member)
            info.size = len(text)
            tar.addfile(info, io.BytesIO(text))
    with open(f"{folder}/{name}", "wb") as f:
        f.write(buf.getvalue())
    os.utime(f"{folder}/{name}", (landed, landed))


def test_no_archives(spark, scratch):
    register_archive_format(spark)
    assert spark.read.format("usage_archives").load(scratch).count() == 0
