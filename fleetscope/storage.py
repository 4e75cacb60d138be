"""Small file-system helpers that work on local paths and on cluster stores.

Executor-side writers (per-host folders, archives) and driver-side manifest
writes go through ``pyarrow.fs`` so that the same code runs against a local
folder, HDFS or an object store named by URI.
"""

from __future__ import annotations

import gzip
import json
import posixpath
from typing import Iterable

from pyarrow import fs as pafs


def _split(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("dbfs:/"):
        return pafs.LocalFileSystem(), "/dbfs/" + path[len("dbfs:/"):].lstrip("/")  # where it is mounted
    if path.startswith(("s3a://", "s3n://")):
        path = "s3" + path[3:]
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _spark_store(path: str):
    """Spark's own file system and path object, for a store named by URI, on the driver.

    Spark reads from more stores than Python does, and has their credentials.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() if ":/" in path and not path.startswith("file:") else None
    if spark is None:
        return None, None
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def join(base: str, *parts: str) -> str:
    return posixpath.join(base.rstrip("/"), *parts)


def makedirs(path: str) -> None:
    fs, p = _split(path)
    fs.create_dir(p, recursive=True)


def exists(path: str) -> bool:
    store, target = _spark_store(path)
    if store is not None:
        return store.exists(target)
    fs, p = _split(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def is_file(path: str) -> bool:
    store, target = _spark_store(path)
    if store is not None:
        return store.exists(target) and store.getFileStatus(target).isFile()
    fs, p = _split(path)
    return fs.get_file_info(p).type == pafs.FileType.File


def write_bytes(path: str, data: bytes) -> None:
    """Write a small file atomically where the store allows it (temp + move)."""
    fs, p = _split(path)
    parent = posixpath.dirname(p)
    if parent:
        fs.create_dir(parent, recursive=True)
    tmp = posixpath.join(parent, f".{posixpath.basename(p)}.tmp")
    with fs.open_output_stream(tmp, compression=None) as out:
        out.write(data)
    fs.move(tmp, p)


def write_text(path: str, text: str) -> None:
    """Write a small text file, compressed if its name ends with ``.gz``."""
    data = text.encode("utf-8")
    write_bytes(path, gzip.compress(data, mtime=0) if path.endswith(".gz") else data)


def write_json(path: str, obj) -> None:
    write_text(path, json.dumps(obj, ensure_ascii=False, indent=2) + "\n")


def read_bytes(path: str) -> bytes:
    fs, p = _split(path)
    with fs.open_input_stream(p, compression=None) as src:
        return src.read()


def read_text(path: str) -> str:
    data = read_bytes(path)
    return (gzip.decompress(data) if path.endswith(".gz") else data).decode("utf-8")


def list_dir(path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is absent)."""
    store, target = _spark_store(path)
    if store is not None:
        return sorted(s.getPath().getName() for s in store.listStatus(target)) if store.exists(target) else []
    fs, p = _split(path)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return []
    sel = pafs.FileSelector(p, recursive=False)
    return sorted(posixpath.basename(i.path) for i in fs.get_file_info(sel))


def list_files(path: str, suffix: str = "") -> list[str]:
    """Full paths of the files under ``path`` whose names end with ``suffix``."""
    fs, p = _split(path)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return []
    sel = pafs.FileSelector(p, recursive=True)
    prefix = path[: len(path) - len(p)] if path.endswith(p) else ""
    return sorted(prefix + i.path for i in fs.get_file_info(sel)
                  if i.type == pafs.FileType.File and i.path.endswith(suffix))


def move(src: str, dst: str) -> None:
    fs, s = _split(src)
    _, d = _split(dst)
    fs.move(s, d)


def delete_dir(path: str) -> None:
    fs, p = _split(path)
    fs.delete_dir(p)


def delete_file(path: str) -> None:
    fs, p = _split(path)
    fs.delete_file(p)


def open_output(path: str):
    fs, p = _split(path)
    parent = posixpath.dirname(p)
    if parent:
        fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(p, compression=None)


def open_input(path: str):
    fs, p = _split(path)
    return fs.open_input_stream(p, compression=None)


def open_unpacked(path: str):
    """The plain content of a gzip file, as a stream."""
    return gzip.open(open_input(path))


def open_random(path: str):
    """A file that can be read from any place, as archives need."""
    fs, p = _split(path)
    return fs.open_input_file(p)


def concat(parts: Iterable[str], target: str) -> None:
    """Stream several files, in the given order, into one target file."""
    with open_output(target) as out:
        for part in parts:
            with open_input(part) as src:
                while True:
                    chunk = src.read(1 << 20)
                    if not chunk:
                        break
                    out.write(chunk)


def size(path: str) -> int:
    fs, p = _split(path)
    return fs.get_file_info(p).size or 0


def require_empty(path: str) -> None:
    """Create ``path`` if needed; refuse a folder that already holds entries (a previous run's output)."""
    if list_dir(path):
        raise FileExistsError(f"output folder is not empty: {path}")
    makedirs(path)
