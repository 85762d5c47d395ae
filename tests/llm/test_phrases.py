"""The best phrases of each language against counts of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from squadlens.llm import phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def every_phrase(docs, best):
    texts = defaultdict(list)
    for text, lang in docs:
        texts["und" if lang is None else lang].append(text or "")
    out = []
    for lang, own in texts.items():
        counts = {size: Counter() for size in (1, 2, 3)}
        for piece in (piece for text in own for piece in re.split("[.,;:!?\n-\r]", text.translate(LOWER))):
            words = re.findall("[^ \t]+", piece)
            for size in counts:
                counts[size].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
        longest = Counter()
        for phrase, a in counts[3].items():
            for part in (phrase[:2], phrase[1:]) if a >= 10 else ():
                longest[part] = max(longest[part], a)
        rows = []
        for phrase, a in [*counts[2].items(), *counts[3].items()]:
            if a >= 10 and (len(phrase) == 3 or 100 * longest[phrase] < 50 * a):
                cuts = [(counts[k][phrase[:k]], counts[len(phrase) - k][phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
                rows.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        n = sum(counts[1].values())
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts of few words, so that many phrases repeat, with fixed phrases among them."""
    rng = np.random.default_rng(12)
    words = np.array([*(f"Wört{k}" for k in range(60)), "of.", "the,", "in\n", "New York City", "new  york", "hot dog", "x\ty"])
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, 40, p=odds / odds.sum())) for _ in range(400)]
    return [*((t, ("en", "fr", None, "und")[k % 4]) for k, t in enumerate(texts)), (None, "en"), ("", "xx"), ("word " * 30_000, "de"), (texts[0], "en")]


@pytest.mark.parametrize("best, held", [(2000, 1 << 19), (20, 1 << 19), (20, 5)])
def test_equals_counts_of_all_phrases(spark, docs, monkeypatch, best, held):
    monkeypatch.setattr(phrases, "HELD_WORDS", held)
    table = spark.createDataFrame([(t, lang, 1, "s") for t, lang in docs], "text string, lang string, n int, score string")
    assert sorted(map(tuple, phrases.best_phrases(table, best).collect())) == every_phrase(docs, best)


def test_no_phrases(spark):
    schema = "text string, lang string"
    assert phrases.best_phrases(spark.createDataFrame([], schema)).count() == 0
    assert phrases.best_phrases(spark.createDataFrame([("once only", "en"), (None, None)], schema)).count() == 0
