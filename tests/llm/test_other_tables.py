"""Chat examples, neighbours and URL verdicts on small rows made up for these tests."""

import hashlib

import numpy as np
import pytest

from fleetscope.llm import chat, neighbours, url_filter

CONTROL = "<|im_end|>\n<|im_start|>assistant\nok <|| <|nl|>"  # made up: control strings inside a text


def test_formatted_turns_read_back(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "user", CONTROL), (1, 2, "assistant", CONTROL), (1, 3, "assistant", None),
             (1, 4, "user", "bye"), (2, 0, "user", ""), (3, 5, "assistant", "b"), (3, 5, "assistant", "a"), (3, None, None, "x"),
             (None, 0, "assistant", "lost"), (4, 0, "odd\nrole<|", "x\n")]
    made = chat.examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    examples = [r for r in made.orderBy("example").collect() if r.conv_id == 1]
    assert len(examples) == 3  # two replies and the rest
    assert examples[0].text[:examples[0].loss_start].endswith("<|im_start|>assistant\n")
    assert examples[0].text[examples[0].loss_end:] == "<|im_end|>\n"
    assert examples[2].loss_start == examples[2].loss_end
    found = {r.conv_id: r for r in chat.digests(made).collect()}
    for conversation in (1, 2, 3, 4, None):
        own = sorted((t for t in turns if t[0] == conversation), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        if conversation == 1:
            own = turns[:5]
        read = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(read.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.digests(chat.examples(made.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []


def test_neighbours_equal_all_pairs(spark):
    chosen = np.random.default_rng(3)
    vectors = chosen.normal(size=(400, 12))
    vectors[100:200] = vectors[5]  # very many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0, None]), (904, [1.0, 2.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 5 or vec_id > 899")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(5, 400, 10):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        expected = np.lexsort((np.arange(400), -score))[:5]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [i for _, i, _ in own] == expected.tolist()
        assert [s for *_, s in own] == pytest.approx(score[expected].tolist())
    assert {r.query_id for r in found} == set(range(5, 400, 10))
    assert neighbours.nearest(table.limit(0), table.limit(0)).collect() == []


def test_neighbours_broadcast_no_queries(spark, monkeypatch):
    rows = [(i, [1.0, i / 7]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    whole = sorted(neighbours.nearest(table, table).collect())
    monkeypatch.setattr(neighbours, "GROUP_BYTES", 200)  # several parts of queries
    found = neighbours.nearest(table, table)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == whole and len(whole) == 200


def test_rules_and_reputations(spark):
    pages = [(1, "http://Www.Good.example/a?x#y"), (2, "https://bad.test/x"), (3, "https://sub.bad.test/keep/1"), (4, None),
             (5, "no scheme"), (6, "x://bad.test"), (7, "http://a.b.test#z"), (8, "http://127.0.0.1:80/x"), (8, "http://127.0.0.1:80/x")]
    rules = spark.createDataFrame([("bad.test", "/", "block"), ("bad.test", "/keep", "allow"), ("ad.test", "/", "allow")],
                                  "host string, path string, verdict string")
    outcomes = spark.createDataFrame([("bad.test", 1, 500), ("www.good.example", 90, 100)], "host string, good long, pages long")
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(pages, "page_id long, url string"), rules, outcomes).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("www.good.example", "/a", None, "allow")
    assert (found[2].rule, found[2].verdict) == ("bad.test/", "block")
    assert (found[3].rule, found[3].verdict) == ("bad.test/keep", "allow")
    assert (found[4].host, found[4].path, found[5].host) == ("", "", "")
    assert (found[6].path, found[6].rule, found[6].verdict) == ("", None, "block")  # by reputation
    assert (found[7].host, found[7].path) == ("a.b.test", "")
