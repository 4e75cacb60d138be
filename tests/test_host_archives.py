"""Loading of zipped per-host exports; records and damage are made up for these tests."""

import zipfile

from pyspark.sql import functions as F

from fleetscope import session, storage
from fleetscope.sinks import archive


def test_each_file_is_zipped_by_a_task_of_its_own(spark):
    out = session.new_run_dir(spark, "archives")
    files = [storage.join(out, "data", f"part-{i}.jsonl") for i in range(6)]
    for path in files:
        storage.write_text(path, path)
    zipped = archive.zip_each(spark, files, storage.join(out, "archives"))
    assert {r.path for r in zipped.collect()} == set(files)
    assert zipped.select(F.col("_metadata.file_name")).distinct().count() == 6
    with zipfile.ZipFile(files[3] + ".zip") as file:
        assert file.read("part-3.jsonl").decode() == files[3]
