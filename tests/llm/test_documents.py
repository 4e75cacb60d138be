"""Document operators against brute force on small rows made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import exact_dedup, language, line_dedup, mixing, near_dedup, packing, token_counts
from fleetscope.llm.queries import tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORDS = "river stone window garden paper silver morning letter bridge candle market forest".split()


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(n))


def rows():
    long_text = prose(1, 3000)
    edited = long_text.split()
    for at in range(50, 3000, 300):
        edited[at] = "changed"
    return [
        (1, "one  two\tthree", "en", "a", "x"), (2, "one two three", "en", "a", "x"), (3, "one two three ", "en", "b", None),
        (4, None, None, None, None), (5, "", "en", None, "y"), (6, long_text, "en", "a", "x"), (7, long_text, "en", "c", "x"),
        (8, " ".join(edited), "en", "c", "x"), (9, long_text[:-1], "de", "b", "x"), (None, "one two three", "de", "b", "x"),
        (10, "<|endoftext|> in a text   with gaps \n\n  and Größe, don't", "de", "b", "x"), (10, "another text", "de", "b", "x"),
        (11, "one two three", "en", "a", "x"), (11, "one two three", "en", "a", "x"), (12, "!!! 123 ...", "en", "a", "x"),
        *((100 + i, prose(i + 10, 5 + 7 * i), "en", "abc"[i % 3], "x") for i in range(40)),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts_share_the_smallest_id(documents):
    groups = defaultdict(list)
    for i, text, *_ in rows():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    found = exact_dedup.mark_copies(documents, block_chars=16).collect()
    assert len(found) == len(rows())
    kept = Counter()
    for r in found:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1}


def test_dropping_copies_keeps_the_columns(documents):
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns  # also the one named like an added column
    assert left.count() == len({re.sub(r"\s+", " ", t or "") for _, t, *_ in rows()})


def test_blocks_that_differ_at_one_place_are_told_apart(spark):
    base = "ab" * 100
    texts = [(i, base[:i] + "X" + base[i + 1:]) for i in range(0, 200, 9)] + [(1000, base), (1001, base)]
    found = exact_dedup.mark_copies(spark.createDataFrame(texts, "doc_id long, text string"), block_chars=8)
    assert found.where("group_size > 1").count() == 2


def test_token_counts_equal_the_library(documents):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = token_counts.count_tokens(documents, tokenizer("byte_bpe_50k.json")).collect()
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected


def test_pieces_round_trip_and_fill_sequences(documents):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = packing.pack(documents, tokenizer("word_bpe_49k.json"), capacity=64).collect()
    expected = Counter()
    for i, text, *_ in rows():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for k, at in enumerate(range(0, len(ids), 64)):
            part = ids[at:at + 64]
            expected[i, k, at, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 1


def test_a_combination_is_the_fullest():
    assert sorted(packing.fullest_combination({7: 1, 5: 2, 3: 1}, 12)) == [5, 7]
    assert sorted(packing.fullest_combination({6: 1, 4: 1, 3: 2}, 12)) == [3, 3, 6]
    assert packing.plan_sequences({}, 12) == {}


def near_groups(texts, least):
    """Components of texts by multiset Jaccard similarity of their five-word shingles, all pairs compared."""
    sets = []
    for text in texts:
        words = (text or "").split()
        seen, own = Counter(), set()
        for at in range(max(1, len(words) - 4)):
            shingle = tuple(words[at:at + 5])
            seen[shingle] += 1
            own.add((shingle, seen[shingle]))
        sets.append(own)
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(documents, spark):
    base = prose(5, 200).split()
    texts = [(i, " ".join(w if (k + i) % 100 or not i else "new" + str(i) for k, w in enumerate(base))) for i in range(30)]
    texts += [(i + 50, t) for i, t, *_ in rows() if i is not None and i < 10]
    group = near_groups([t for _, t in texts], 0.8)
    smallest = {g: min(texts[k][0] for k in range(len(texts)) if group[k] == g) for g in group}
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {texts[k][0]: smallest[g] for k, g in enumerate(group)}
    assert sum(r.kept for r in found) == len(smallest)
    assert near_dedup.drop_near_duplicates(documents).columns == documents.columns


def test_all_texts_of_a_large_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    chosen = random.Random(8)
    signatures = [bytes(chosen.randrange(1, 256) for _ in range(near_dedup.BINS)) for _ in range(30)]
    texts = [(bytes([k, copy]), [1], signature) for k, signature in enumerate(signatures) for copy in (0, 1)]
    found = near_dedup.candidate_links(spark.createDataFrame(texts, "_same binary, _keys array<long>, _signature binary"))
    assert {(bytes(r.a), bytes(r.b)) for r in found.collect()} == {(bytes([k, 0]), bytes([k, 1])) for k in range(30)}


def test_candidates_that_were_not_joined_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "ALIGNED_BLOCK", 4)  # so that the texts meet in several tasks
    names = [bytes([k]) for k in range(8)]
    keys = [[7, 1] if k < 7 else [8, 1] for k in range(8)]  # the last one shares only the second key
    table = spark.createDataFrame([(n, k, bytes([7]) * near_dedup.BINS) for n, k in zip(names, keys)],
                                  "_same binary, _keys array<long>, _signature binary")
    roots = spark.createDataFrame([(names[k], names[0]) for k in range(3)], "node binary, root binary")
    places = near_dedup.unjoined_places(table, roots)
    assert {(r._band, r._same[0]) for r in places.collect()} == {*((0, k) for k in range(7)), *((1, k) for k in range(8))}
    # Shingles of the texts: 2 is like 5, and 4 like 7; all others differ.
    made = {k: np.arange(40, dtype=np.uint32) + 100 * {5: 2, 7: 4}.get(k, k) for k in range(8)}
    made[5][3] = made[7][20] = 9999
    found = spark.createDataFrame([(names[k], made[k].tobytes()) for k in range(8)], "_same binary, _shingles binary")
    links = near_dedup.unjoined_links(places, table, found, 0.8)
    assert {frozenset((r.a[0], r.b[0])) for r in links.collect()} == {frozenset((2, 5)), frozenset((4, 7))}


def test_repeated_lines_leave_the_first(spark):
    line = prose(3, 30)
    alike = line + " end"
    found = line_dedup.repeated_lines(spark.createDataFrame(
        [(1, f"{line}\n\nother words here\n"), (2, f"new\n{line}\n\n{alike}"), (3, None), (4, ""), (None, line)],
        "doc_id long, text string"))
    assert {r.doc_id: (r.n_lines, r.repeated) for r in found.collect()} == {
        1: (4, []), 2: (4, [1, 3]), 3: (0, []), 4: (1, []), None: (1, [0])}
    text = F.lit("a\nb\nc")
    assert spark.range(1).select(line_dedup.without_lines(text, F.array(F.lit(1)))).first()[0] == "a\nc"


def test_lines_are_compared_over_their_whole_length(spark):
    sentence = "The old bridge over the river was closed for repairs in May"
    unspaced = "".join(chr(0x4E00 + 37 * k % 5000) for k in range(80))
    lines = ["https://example.com/river/stone-window", "https://example.com/market?candle=17&forest=2",
             "See https://example.com/garden-paper-silver", "See https://example.com/morning/letters/4711",
             sentence, sentence.replace("closed", "cloned"), unspaced, unspaced[:40] + "x" + unspaced[41:], "short line", "short line."]
    found = line_dedup.repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"))
    assert found.first().repeated == [5, 7, 9]


@pytest.mark.parametrize("pairs", [5, 20])
def test_all_lines_that_share_a_key_are_compared(spark, pairs):
    lines = [prose(k, 20) + end for k in range(pairs) for end in ("", " end")]
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    marks = line_dedup.lines_of(table, "text").withColumn("_keys", F.array(F.lit(1).cast("long")))
    number = {r["_hash"]: r["_at"] for r in marks.collect()}
    found = line_dedup.similar_lines(marks, table, "text", 0.8).collect()
    assert {frozenset((number[r.a], number[r.b])) for r in found} == {frozenset((2 * k, 2 * k + 1)) for k in range(pairs)}


def test_only_lines_that_may_be_alike_are_paired(spark):
    lines = [prose(k, 20 + 3 * k) + end for k in range(20) for end in ("", " end")]
    texts = line_dedup.lines_of(spark.createDataFrame([("\n".join(lines),)], "text string"), "text").select("_hash", "_line")
    number = {r["_hash"]: lines.index(r["_line"]) for r in texts.collect()}
    keyed = texts.select(F.lit(1).cast("long").alias("_key"), "_hash")
    none = spark.createDataFrame([], "node long, root long")
    found = line_dedup.unjoined_pairs(keyed, none, texts, line_dedup.sketches(texts), 0.8).collect()
    assert {frozenset((number[r.a], number[r.b])) for r in found} == {frozenset((2 * k, 2 * k + 1)) for k in range(20)}


def test_every_language_is_learnt(spark):
    # 150 languages made up for this test, each of its own few syllables.
    chosen = random.Random(5)
    def text(k):
        own = random.Random(k)
        syllables = ["".join(own.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3)) for _ in range(12)]
        return " ".join(chosen.choice(syllables) + chosen.choice(syllables) for _ in range(60))

    table = spark.createDataFrame([(4 * k + j, text(k), f"l{k:03}") for k in range(150) for j in range(4)], "doc_id long, text string, lang string")
    found = language.identify(table, language.learn(table, F.col("doc_id") % 4 != 0)).where("doc_id % 4 = 0")
    assert found.where("lang_pred = lang").count() == 150


def test_texts_in_no_learnt_language_are_rejected(spark):
    chosen = random.Random(6)
    learnt = [(k, prose(k, 60).translate({ord(c): None for c in "0123456789"}), "en") for k in range(30)]
    letters = " ".join("".join(chosen.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(50))
    model = language.learn(spark.createDataFrame(learnt, "doc_id long, text string, lang string"), F.lit(True))
    texts = [(1, "river stone"), (2, "A garden."), (3, letters), (4, "Это текст на другом языке"), (5, "OK"), (6, None), (7, "42")]
    kept = language.in_some_language(spark.createDataFrame(texts, "doc_id long, text string"), model)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5}


def test_languages_of_held_out_texts(spark):
    made_up = {"xx": "bada kolo miru tasa neko".split(), "yy": "strengst plochten grufft wrelst zwirn".split()}
    chosen = random.Random(4)
    texts = [(i, " ".join(chosen.choices(words, k=3 + i % 20)), lang) for i, (lang, words) in enumerate(list(made_up.items()) * 60)]
    table = spark.createDataFrame([*texts, (900, None, "xx"), (901, "12 !", "yy"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.learn(table, F.col("doc_id") % 3 != 0)
    found = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in texts)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert language.learn(table.where("lang is null"), F.lit(True)) is None


def test_a_mix_meets_its_targets(documents):
    weights = mixing.repeating_weights(documents)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, None: 1}
    found = mixing.mix_report(documents, weights).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.taken <= 3 * r["size"]
        sizes[r.source_size] += r["size"]
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for size, words in sizes.items():
        assert size == words
        assert taken[size] == pytest.approx(target[size], rel=0.1, abs=5)
    assert mixing.mix(documents, weights).count() == sum(r.copies for r in found)


def test_sources_and_languages_meet_their_targets_together(spark):
    draw = random.Random(5)
    table = [(i, prose(i, draw.randrange(1, 30)), draw.choice(["en", "en", "de", None]), draw.choice("aabc")) for i in range(3000)]
    documents = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
    sources, languages = {"a": 1.0, "b": 1.5, "c": 1.5}, {"en": 2.0, "de": 2.0, None: 1.0}
    found = {r.doc_id: r for r in mixing.mix_report(
        documents, spark.createDataFrame(list(sources.items()), "source string, weight double"),
        others={"lang": spark.createDataFrame(list(languages.items()), "lang string, weight double")}).collect()}
    words, taken = Counter(), Counter()
    for i, text, lang, source in table:
        words[source, lang] += len(text.split())
        taken[source, lang] += found[i].taken
    total = sum(words.values())
    # The dual solved plainly, all unknowns at once: Newton steps with the whole curvature matrix.
    cells, groups = list(words), [*sources, *languages]
    member = np.array([[g == s for g in sources] + [g == l for g in languages] for s, l in cells], float)
    size = np.array([words[c] for c in cells], float)
    target = np.array([total * w / 4 for w in sources.values()] + [total * w / 5 for w in languages.values()])
    dual = np.zeros(len(groups))
    for _ in range(50):
        given = size * np.exp(member @ dual)
        dual += np.linalg.pinv(member.T @ (given[:, None] * member)) @ (target - member.T @ given)
    assert np.abs(member.T @ given - target).max() < 1e-6 * total
    assert np.abs([taken[c] for c in cells] - given).max() < 10
    assert found[0].target == pytest.approx(total * sources[table[0][3]] / 4)


def test_targets_that_contradict_each_other_end_the_steps(spark):
    documents = spark.createDataFrame([(i, "a b c", "xy"[i % 2], "ab"[i % 2]) for i in range(100)], "doc_id long, text string, lang string, source string")
    found = mixing.mix_report(documents, spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double"),
                              others={"lang": spark.createDataFrame([("x", 3.0), ("y", 1.0)], "lang string, weight double")}).collect()
    assert len(found) == 100 and all(r.taken <= 9 for r in found)


def test_capped_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    assert {r.source: r.target for r in mixing.capped_targets(sources).collect()} == {"a": 30, "b": 90, "c": 90}


@pytest.mark.parametrize("operator", [
    exact_dedup.drop_copies, near_dedup.drop_near_duplicates, lambda d: mixing.mix(d, mixing.repeating_weights(d)),
    lambda d: language.in_some_language(d, language.learn(d, F.lit(True)))])
def test_columns_named_like_working_columns_stay_as_they_were(documents, operator):
    names = ["_id", "_hash", "_text", "_key", "_draw", "_size", "_document", "kept", "score", "lang_pred", "group_size", "a.b"]
    clashing = documents.select("doc_id", "text", "lang", "source", *[
        F.concat_ws("/", F.lit(name), "doc_id").alias(name) for name in names])
    found = operator(clashing)
    assert found.columns == clashing.columns
    left = found.collect()
    assert left
    for row in left:
        own = "" if row.doc_id is None else f"/{row.doc_id}"
        assert list(row[4:]) == [name + own for name in names]


def test_digits_and_marks_are_no_letters(spark):
    table = spark.createDataFrame([(1, "some words", "en"), (2, "\u00b2 \u00bd 12", None), (3, "\u0416", None)],
                                  "doc_id long, text string, lang string")
    found = language.identify(table, language.learn(table, F.lit(True))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "und", 3: "en"}


@pytest.mark.parametrize("operator", [
    exact_dedup.mark_copies, exact_dedup.drop_copies, near_dedup.near_duplicates, near_dedup.drop_near_duplicates,
    line_dedup.repeated_lines, lambda d: mixing.mix(d, mixing.repeating_weights(d)),
    lambda d: packing.pack(d, tokenizer("word_bpe_49k.json")),
    lambda d: token_counts.count_tokens(d, tokenizer("byte_bpe_50k.json")),
    lambda d: language.identify(d, language.learn(d, F.lit(True)))])
def test_an_empty_table_gives_an_empty_result(empty, operator):
    assert operator(empty).collect() == []
