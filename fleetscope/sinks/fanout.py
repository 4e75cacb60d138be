"""The same datasets to several formats, and delivery to a user's destination."""

from __future__ import annotations

import json
from copy import copy
from dataclasses import dataclass
from typing import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from fleetscope import session, storage
from fleetscope.functions.records import records as as_records
from fleetscope.sinks import flat, render

FORMATS = ("jsonl", "xml")


def check_formats(formats: Sequence[str]) -> list[str]:
    """Normalise format names (``json`` is JSON Lines); an unknown name raises before any write."""
    out = []
    for f in formats:
        name = "jsonl" if f == "json" else f
        if name not in FORMATS:
            raise ValueError(f"unknown output format: {f}")
        out.append(name)
    return out


def write_fanout(datasets: Mapping[str, DataFrame], out_dir: str, formats: Sequence[str], run_time: str,
                 base: str = render.DEFAULT_NAMESPACE_BASE, metadata: Mapping | None = None,
                 compression: str | None = None) -> DataFrame:
    """Write every dataset in every format under ``out_dir/{format}``.

    The datasets are computed once.  JSON Lines is written first; the other
    formats read that written output back with each dataset's exact schema
    (the round trip is lossless), so the enrichment is not recomputed and no
    executor-side cache of the whole export is needed - a written folder on
    shared storage also survives the loss of executors.
    """
    names = check_formats(formats)
    spark = next(iter(datasets.values())).sparkSession
    order = sorted(dict.fromkeys(names), key=lambda f: f != "jsonl")
    jsonl_dir = storage.join(out_dir, "jsonl")
    rows = []
    for fmt in order:
        target = storage.join(out_dir, fmt)
        if fmt == "jsonl":
            counts = flat.write_jsonl(datasets, target, run_time, metadata, compression=compression)
        else:
            source = datasets
            if "jsonl" in order:
                source = {k: spark.read.schema(v.schema).option("mode", "FAILFAST")
                          .option("timestampFormat", render.TIMESTAMP_FORMAT)
                          .json(storage.join(jsonl_dir, f"{k}.jsonl")) for k, v in datasets.items()}
            counts = flat.write_xml(source, target, run_time, base, metadata, compression=compression)
        rows += [(fmt, k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "format STRING, dataset STRING, records BIGINT")


class RecordDestination:
    """A user's destination: receives batches of records of one dataset on an executor.

    Subclasses implement ``open(dataset, partition_id, attempt)``, ``write_batch(records)``
    and ``close()``; each task has a copy of its own, so it must be picklable. Spark may
    run a task again, or twice at once. A destination that keeps what an attempt wrote
    apart until ``commit`` delivers every record exactly once: ``close`` returns a token of
    the attempt, and ``commit`` gets those of one successful attempt for each partition,
    after all have ended. One that delivers in ``write_batch`` may deliver a partition again.
    """

    def open(self, dataset: str, partition_id: int, attempt: int) -> None:
        pass

    def write_batch(self, records: list[dict]) -> None:
        raise NotImplementedError

    def close(self) -> str | None:
        pass

    def commit(self, dataset: str, tokens: list[str]) -> None:
        """Deliver what these attempts wrote; runs once per dataset, on the driver."""

    def abort(self, dataset: str, tokens: list[str]) -> None:
        """Drop what these attempts wrote: the dataset failed."""


@dataclass
class Delivered(WriterCommitMessage):
    """What one attempt has handed over."""
    records: int
    token: str | None


class DeliveryWriter(DataSourceArrowWriter):
    """Delivers one dataset under Spark's commit protocol."""

    def __init__(self, make: Callable[[], RecordDestination], dataset: str, batch_size: int, report: str):
        self.make, self.dataset, self.batch_size, self.report = make, dataset, batch_size, report

    def write(self, batches: Iterator[pa.RecordBatch]) -> Delivered:
        from pyspark import TaskContext
        task = TaskContext.get()
        destination, n = self.make(), 0
        destination.open(self.dataset, task.partitionId() if task else 0, task.taskAttemptId() if task else 0)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, self.batch_size):
                    records = as_records(batch.slice(start, self.batch_size))
                    destination.write_batch(records)
                    n += len(records)
        finally:
            token = destination.close()
        return Delivered(n, token)

    def commit(self, messages: list[Delivered | None]) -> None:
        done = [m for m in messages if m is not None]
        self.make().commit(self.dataset, [m.token for m in done if m.token is not None])
        storage.write_json(self.report, {"dataset": self.dataset, "records": sum(m.records for m in done)})

    def abort(self, messages: list[Delivered | None]) -> None:
        self.make().abort(self.dataset, [m.token for m in messages if m is not None and m.token is not None])


def write_custom(datasets: Mapping[str, DataFrame], destination: RecordDestination | Callable[[], RecordDestination],
                 batch_size: int = 500) -> DataFrame:
    """Deliver each dataset in batches to ``destination``; returns records delivered per dataset.

    Delivery runs on the executors, once and before this function returns; reading
    the result delivers nothing again. See :class:`RecordDestination` for what happens
    when a task fails.
    """
    make = destination if callable(destination) and not isinstance(destination, RecordDestination) \
        else (lambda d=destination: copy(d))
    spark = next(iter(datasets.values())).sparkSession
    session.ship_package(spark)
    reports = session.new_run_dir(spark, "deliveries")
    rows = []
    for number, (name, df) in enumerate(datasets.items()):
        report = storage.join(reports, f"{number}.json")
        delivery = DeliveryWriter(make, name, batch_size, report)

        class Delivery(DataSource):
            @classmethod
            def name(cls) -> str:
                return "fleetscope_delivery"

            def writer(self, schema, overwrite: bool, own=delivery) -> DataSourceArrowWriter:
                return own

        spark.dataSource.register(Delivery)
        df.write.format("fleetscope_delivery").mode("append").save()
        rows.append((name, json.loads(storage.read_text(report))["records"]))
    return spark.createDataFrame(rows, "dataset STRING, records BIGINT")


class JsonLinesFolder(RecordDestination):
    """Example destination: one JSON Lines file per dataset and partition in a folder, each delivered exactly once."""

    def __init__(self, folder: str):
        self.folder = folder
        self._out = self._path = None

    def open(self, dataset: str, partition_id: int, attempt: int) -> None:
        self._path = storage.join(self.folder, "_attempts", dataset, f"part-{partition_id:05d}.jsonl.{attempt}")
        self._out = storage.open_output(self._path)

    def write_batch(self, records: list[dict]) -> None:
        encode = json.JSONEncoder(ensure_ascii=False, default=str).encode
        self._out.write("".join([encode(r) + "\n" for r in records]).encode("utf-8"))

    def close(self) -> str:
        self._out.close()
        return self._path

    def commit(self, dataset: str, tokens: list[str]) -> None:
        storage.makedirs(storage.join(self.folder, dataset))
        for path in tokens:
            storage.move(path, storage.join(self.folder, dataset, path.rsplit("/", 1)[1].rsplit(".", 1)[0]))

    def abort(self, dataset: str, tokens: list[str]) -> None:
        for path in tokens:
            storage.delete_file(path)
