"""Benchmark passages in documents against a search for every window."""

import hashlib
import re

import pytest

from squadlens.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

ITEMS = [
    (1, " ".join(f"w{k}" for k in range(25))), (2, "The Quick-brown fox: jumps!"), (3, "ünï"), (4, None), (5, "... ,"), (6, " ".join(f"w{k}" for k in range(15, 40))),
    (10, "a b a b a b a b a b a b"), (None, "no id at all"), (1, "one more text of item one"), (7, "Ünï")]
TEXTS = [
    None, "", " - ", "x " + " ".join(f"W{k}," for k in range(5, 33)) + " y", " ".join(f"w{k}" for k in range(9)), "the quick brown fox jumps over the quick brown fox",
    "a b " * 30, "say ünï, not Ünï or ünïx", "no id at all", "w0 " * 20_000, " ".join(f"w{k}" for k in range(25)) * 2, "brown fox jumps the quick", "one more text of item one"]


def windows_found(text, items):
    words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
    for item_id, item in items:
        own = WORD.findall((item or "").translate(LOWER))
        size = min(10, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else ()
        for k in range(len(words) - size + 1 if own else 0):
            if tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                found.update([str(item_id)] if item_id is not None else [])
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_equals_search_for_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(k % 11, text, 1, "s") for k, text in enumerate(TEXTS)], "doc_id long, text string, items int, spans string")
    rows = decontamination.contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == sorted((k % 11, *windows_found(text, ITEMS)) for k, text in enumerate(TEXTS))


def test_passages_are_spans_of_words(spark):
    docs = spark.createDataFrame([(1, "look: the quick brown fox jumps, ünï")], "doc_id long, text string")
    row = decontamination.find_passages(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).first()
    assert (row["n_words"], row["spans"], row["items"]) == (7, [[1, 7]], ["2", "3"])


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r["contaminated"] for r in decontamination.contamination(docs, none).collect()] == [False]
    assert decontamination.contamination(docs.limit(0), spark.createDataFrame(ITEMS, none.schema)).count() == 0
