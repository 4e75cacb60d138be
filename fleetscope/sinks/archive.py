"""Archives of written export files, made on the executors.

``zip_each`` turns files a writer has just produced into one-member
``name.zip`` archives.  The file list is metadata; the compression itself runs
as a Spark job, one task per file, each streaming bytes from the source into the
archive.  A failure in any archive fails the job.
"""

from __future__ import annotations

import uuid
import zipfile
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetscope import session, storage


def _zip_one(path: str, packed: bool) -> str:
    """Archive one file next to itself, then remove it; safe to run again after a lost task.

    The archive is written under a temporary name and renamed when complete;
    a source that is already gone with its archive in place was finished by
    an earlier attempt.
    """
    plain = path.removesuffix(".gz") if packed else path
    target = plain + ".zip"
    if not storage.exists(path) and storage.exists(target):
        return target
    member = plain.rstrip("/").rsplit("/", 1)[-1]
    tmp = target + f".tmp-{uuid.uuid4().hex[:8]}"
    with storage.open_output(tmp) as raw, zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as zf, \
            (storage.open_unpacked if packed else storage.open_input)(path) as src, zf.open(member, "w", force_zip64=True) as dst:
        while True:
            chunk = src.read(1 << 20)
            if not chunk:
                break
            dst.write(chunk)
    storage.move(tmp, target)
    storage.delete_file(path)
    return target


def _zip_task(packed: bool):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            archives = [_zip_one(p, packed) for p in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_pydict({"path": [a.removesuffix(".zip") for a in archives], "archive": archives})
    return run


def zip_each(spark: SparkSession, files: list[str], result_dir: str, packed: bool = False) -> DataFrame:
    """Zip each of ``files`` (written by the caller in this run) into its own archive, in parallel.

    With ``packed``, the files are gzip files, and their plain content is archived.
    The originals are removed once their archive is complete.  Returns
    ``(path, archive)`` rows, kept as a small Parquet table in ``result_dir``.
    """
    if not files:
        return spark.createDataFrame([], "path STRING, archive STRING")
    session.ship_package(spark)
    listing = spark.createDataFrame([(f,) for f in files], "path STRING")
    # By range, so that each of as many tasks as files gets one; dealt by hash, some would get several.
    out = listing.repartitionByRange(len(files), "path").mapInArrow(_zip_task(packed), "path STRING, archive STRING")
    out.write.parquet(result_dir)
    return spark.read.parquet(result_dir)
