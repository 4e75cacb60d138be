"""Search with the index against a search of every record."""

import pytest
from pyspark.sql import functions as F

from fleetscope import session
from fleetscope.operators.filters import search_records
from fleetscope.operators.search_index import SearchIndex
from fleetscope.plans import audits
from fleetscope.sources.tables import read_table
from helpers import rows


@pytest.mark.parametrize("name", ["applications", "vulnerabilities"])
def test_index_finds_what_a_full_search_finds(spark, odd, name):
    records = read_table(spark, odd, name)
    index = SearchIndex.build(records, session.new_run_dir(spark, "search-index"), file_records=50)
    some = records.where("id <> ''").orderBy("_seq").first()
    for term in ("Notes", '"vendor":', some.id, some.id[3:9].upper(), "no such text", "xq", "", None):
        assert rows(index.search(term).select("_seq", "id")) == rows(search_records(records, term).select("_seq", "id")), term


def test_only_records_with_all_pieces_are_candidates(spark):
    # Made-up records: letters of several bytes or two UTF-16 units, repeated rows, nulls, names that the search uses itself.
    texts = ["BÜRO 1", "büro 2", "bür", "üro", None, "", "😀 ok", "büro 2", "abc", "bcd"] * 30
    records = spark.createDataFrame([(i, t, "f", 1) for i, t in enumerate(texts)], "_seq long, file string, marks string, neighbours int").coalesce(1)
    index = SearchIndex.build(records, session.new_run_dir(spark, "search-index"), file_records=70)
    for term, found in (("Büro", 90), ("😀 O", 30), ("abcd", 0), ("ü", 150), ("bcd", 30)):
        assert index.search(term).count() == found == search_records(records, term).count()
    assert index.candidates("BÜRO").agg(F.sum(F.bit_count("marks"))).first()[0] == 90
    one = index.search('"_seq":299,')
    assert one.columns == records.columns and len(one.inputFiles()) < len(index.records.inputFiles())


def test_a_piece_that_many_records_have_is_one_row_of_marks(spark):
    records = spark.range(3000).select(F.col("id").alias("_seq"), F.concat(F.lit("text "), "id").alias("id")).coalesce(1)
    index = SearchIndex.build(records, session.new_run_dir(spark, "search-index"))
    assert index.marks.groupBy("piece", "file").count().agg(F.max("count")).first()[0] == 1
    assert index.candidates("text ").agg(F.sum(F.bit_count("marks"))).first()[0] == 3000
    assert index.search("text 299").count() == 11


def test_an_empty_table_has_an_index(spark):
    index = SearchIndex.build(spark.createDataFrame([], "_seq long, id string"), session.new_run_dir(spark, "search-index"))
    assert index.search("term").count() == index.search("a").count() == 0


def test_terms_are_found_in_the_findings(spark, odd):
    records, found = read_table(spark, odd, "vulnerabilities"), audits.search_findings(spark, odd)
    for term in audits.SEARCH_TERMS:
        assert rows(found.where(F.col("term") == term).select("_seq", "id")) == rows(search_records(records, term).select("_seq", "id"))
