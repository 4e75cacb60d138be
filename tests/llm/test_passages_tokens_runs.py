"""Decontamination, token alignment and periodic runs against brute force, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import alignment, decontamination, periodic
from fleetscope.llm.queries import tokenizer

SCHEMA = "doc_id long, text string, n_words string, passages string"


def documents(spark, texts):
    """Rows with columns that are named like those the operators add."""
    return spark.createDataFrame([(i, text, "x", "y") for i, text in texts], SCHEMA)


def made_up(seed, n, kinds):
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(kinds)}" for _ in range(n))


# --- Passages of test items ---

ITEMS = [(1, made_up(1, 30, 50)), (1, "Three short WORDS"), (2, made_up(2, 10, 50)), (3, None), (4, "... !"), (None, "one without id"),
         (5, made_up(1, 30, 50)), (6, "größe ÄÖ 42")]


def test_passages_equal_all_windows_compared(spark):
    texts = [(1, None), (2, ""), (3, "say: three, short -- words!"), (3, "say: three, short -- words!"), (4, "GRÖßE größe ÄÖ 42x größe ÄÖ 42"),
             (None, "one without id"), (5, "before " + ITEMS[0][1] + " after " + ITEMS[2][1][:-3]), (6, ITEMS[0][1][20:70]),
             *((10 + k, made_up(k, 300, 3)) for k in range(3))]
    items = [*ITEMS, (7, made_up(10, 12, 3))]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at:at + 10])].add(item)
    expected = Counter()
    for i, text in texts:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids - {None}
        expected[i, len(own), tuple(sorted(hit)), tuple(sorted(found))] += 1
    tests = spark.createDataFrame(items, "item_id long, text string")
    for part_words in (500_000, 3):  # one automaton, and many of few words each
        rows = decontamination.find_passages(documents(spark, texts), tests, part_words=part_words).collect()
        assert Counter((r.doc_id, r.n_words, tuple(k for p in r.passages for k in range(p.start, p.end)), tuple(sorted(r["items"])))
                       for r in rows) == expected


def test_removal_keeps_all_other_text_and_columns(spark):
    item = made_up(1, 12, 50)
    rows = documents(spark, [(1, f"A  start, ({item.upper()})!\nAn end, that is longer than what is taken out of the middle."),
                             (2, item), (3, "clean  text\t!"), (4, None)])
    left = decontamination.remove_passages(rows, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == rows.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: "A  start, ()!\nAn end, that is longer than what is taken out of the middle.", 3: "clean  text\t!", 4: None}


def test_without_items_or_documents_nothing_is_found(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.summary(decontamination.find_passages(documents(spark, [(1, "some text")]), none)).first()
    assert (found.n_words, found.n_hit, found.n_items, found.contaminated) == (2, 0, 0, False)
    assert decontamination.find_passages(documents(spark, []), none).count() == 0


# --- Tokens that end together ---

TEXTS = [(1, None), (2, ""), (3, "Hello there, world"), (3, "Hello there, world"), (4, "<|endoftext|> and </s> are text   here\n\n"),
         (5, "日本語 with Ünïcode \U0001F600 and \x00 control"), (6, "an ▁ underline that one tokenizer takes for a space"), (None, "no id"),
         (7, made_up(3, 3000, 500)), (8, " "), (9, "x" * 500)]


def test_links_equal_those_of_all_ends_compared(spark):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    names = alignment.ByteTokens(paths[0]).names.to_pylist(), alignment.PieceTokens(paths[1]).names.to_pylist()
    links, counts = [], Counter()
    for i, text in TEXTS:
        whole, ends = (" " + (text or "")).encode(), []
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        fits = bool(text) and all(b"".join(map(own.__getitem__, side)) == whole for own, side in zip(names, ids))
        for own, side in zip(names, ids if fits else ((), ())):
            ends.append(dict(zip(np.cumsum([len(own[t]) for t in side]).tolist(), side)))
        found = [(ends[0][end], ends[1][end]) for end in sorted(ends[0].keys() & ends[1].keys())]
        counts.update(found)
        links.append((i, len(ends[0]), len(ends[1]), found))
    assert sum(not found for *_, found in links) == 3  # null, empty and the one with a changed character
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter((i, a, b, len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found)) for i, a, b, found in links)
    rows = alignment.summary(documents(spark, TEXTS), *paths).collect()
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) for r in rows) == expected
    assert all(r.n_groups == r.n_links and bool(r.groups_sha256) == bool(r.n_a) for r in rows)
    assert alignment.summary(documents(spark, []), *paths).count() == 0


# --- Periodic runs ---

def all_runs(words):
    """Every period of every stretch compared."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(3 * period, 24):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words_and_runs_of_random_words():
    chosen = random.Random(4)
    for _ in range(400):
        words = [chosen.randrange(1, 4) for _ in range(chosen.randrange(2, 60))]
        at, period = chosen.randrange(len(words)), chosen.randrange(1, 7)
        for k in range(at + period, len(words)):
            words[k] = words[k - period]
        lengths = periodic.lyndon_lengths(np.array(words))
        for i, length in enumerate(lengths.tolist()):
            smaller = next((k for k in range(i + 1, len(words)) if words[k:] < words[i:]), len(words))
            assert length == smaller - i
        assert periodic.find_runs(np.array(words)) == all_runs(words)


def test_repetitions_of_texts(spark):
    texts = [(1, None), (2, ""), (3, "ha " * 24), (4, "ha " * 23), (5, "start\x0b" + "one two\tthree " * 9 + "end"), (5, made_up(5, 400, 9)),
             (None, "a b " * 12 + "a a " * 12), (6, made_up(6, 40, 999) + " " + (made_up(7, 30, 999) + " ") * 4 + made_up(8, 50, 999)),
             (7, "a\xa0b " * 30), (8, "same " * 20_000)]
    rows = periodic.find_repetitions(documents(spark, texts)).collect()
    expected = Counter()
    for i, text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = all_runs(words) if len(words) < 20_000 else [(0, 20_000, 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected[i, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in dropped)] += 1
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in rows) == expected
    assert periodic.find_repetitions(documents(spark, [])).count() == 0


def test_the_strongest_repetition_has_most_periods(spark):
    found = periodic.summary(periodic.find_repetitions(documents(spark, [(1, "a b " * 12 + "x " + "c d " * 12 + "y " + "e f g " * 8), (2, "none")])))
    assert [tuple(r) for r in found.select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").orderBy("doc_id").collect()] == [
        (1, 3, 0, 24, 2, 12_000), (2, 0, None, None, None, None)]
    assert found.where(F.col("doc_id") == 2).first().runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("part", ["a", "bb"])
def test_words_between_passages_stay(part):
    assert decontamination.without_words(f"{part} x y {part}", [{"start": 1, "end": 3}]) == f"{part}  {part}"
