"""Classifiers on made-up texts: held-out accuracy, and defined scores for odd rows."""

import numpy as np
import pytest

from squadlens.llm import hidden_markov, quality, toxicity


def _texts(seed, n):
    rng = np.random.default_rng(seed)
    words = [f"{a}{b}{c}" for a in "bdgklm" for b in "aeiou" for c in "nrst"]
    for i in range(n):
        yield i, [str(w) for w in rng.choice(words, rng.integers(20, 120))], bool(rng.integers(2)), rng


def _accuracy(rows, labels):
    return np.mean([(r["score"] >= 0.5) == labels[r["doc_id"]] for r in rows if r["doc_id"] >= 300])


def test_quality(spark, make_docs, odd_docs):
    docs, labels = [], {}
    for i, words, good, rng in _texts(1, 450):
        if not good:
            words = [w.upper() + "!!" if rng.random() < 0.5 else words[0] for w in words]
        docs.append((i, " ".join(words)))
        labels[i] = good
    table = make_docs(docs)
    model = quality.train(table, spark.createDataFrame([(i, int(y)) for i, y in labels.items() if i < 300] + [(None, 1), (5000, None)], "doc_id long, label int"))
    assert _accuracy(quality.score_quality(table, model).collect(), labels) > 0.95
    scores = quality.score_quality(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    kept = quality.drop_poor(table, model, 0.5)
    assert kept.columns == table.columns and abs(kept.count() - sum(labels.values())) < 15


def test_toxicity_finds_the_passage(spark, make_docs, odd_docs):
    docs, labels = [], {}
    for i, words, toxic, rng in _texts(2, 450):
        if toxic:  # invented insults
            place = int(rng.integers(len(words)))
            words[place:place] = [str(w) for w in rng.choice(["zorgle", "vilkrat", "grumwit"], 2)]
        docs.append((i, " ".join(words)))
        labels[i] = toxic
    table = make_docs(docs)
    model = toxicity.train(table, spark.createDataFrame([(i, int(y)) for i, y in labels.items() if i < 300], "doc_id long, label int"))
    rows = toxicity.score_toxicity(table, model).collect()
    assert _accuracy(rows, labels) > 0.97
    for r in rows:
        if labels[r["doc_id"]]:
            best = max(r["passages"], key=lambda p: p["evidence"])
            assert docs[r["doc_id"]][1].split()[best["first_word"]] in ("zorgle", "vilkrat", "grumwit")
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)


def test_training_stops_at_so_many_bytes(spark, make_docs):
    docs = [(i, " ".join(f"w{i}x{k}" for k in range(200)) if i % 2 else "A!! " * 50) for i in range(60)]
    labels, seen = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int"), []
    table = make_docs([*docs, *docs[:5]])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "fit", lambda rows, labels: seen.append([x.nbytes for x in rows]))
        for most in (quality.TRAINING_BYTES, 20_000, 1):
            quality.train(table, labels, most_bytes=most)
    assert [len(x) for x in seen][::2] == [60, 1] and 1 < len(seen[1]) < 60 and sum(seen[1]) <= 20_000


def test_weaker_passages_add_up():
    model = toxicity.Model(np.zeros(0, np.uint64), np.zeros(0), scale=1.0, rate=0.01)
    one, two = [(3, 4, 5.0)], [(3, 4, 5.0), (50, 51, 5.0)]
    assert model.significance(100, two) > model.significance(100, one) == toxicity.chance_of_one(5.0)
    # What ordinary text has anyway doesn't count.
    assert model.significance(100, [*one, *((k, k, 1.0) for k in range(10, 40, 2))]) == model.significance(100, one)


@pytest.mark.parametrize("train", [quality.train, toxicity.train])
def test_training_without_labels(spark, make_docs, train):
    train(make_docs([(1, "a b")]), spark.createDataFrame([], "doc_id long, label int"))


def test_maximal_segments_equal_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(200):
        values = np.where(rng.random(14) < 0.4, rng.uniform(0.1, 2, 14), -0.3)
        hits = np.flatnonzero(values > 0)
        found = toxicity.maximal_segments(hits, values[hits])
        sums = np.r_[0, np.cumsum(values)]
        best = max(sums[b] - sums[a] for a in range(15) for b in range(a, 15))
        assert abs(max((s for _, _, s in found), default=0) - best) < 1e-9
        assert all(abs(sums[b + 1] - sums[a] - s) < 1e-9 for a, b, s in found)
        assert all(b < a for (_, b, _), (a, _, _) in zip(found, found[1:]))


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng, states = np.random.default_rng(5), hidden_markov.STATES
    model = hidden_markov.Model(rng.dirichlet(np.ones(states), 2), rng.dirichlet(np.ones(states), states), rng.uniform(0.1, 3, (6, states)).astype(np.float32))
    symbols = np.array([0, 3, 1, 5, 2])
    total = model.starts[0] * model.weights[symbols[0]]
    for s in symbols[1:3]:
        total = np.array([sum(total[a] * model.moves[a, b] for a in range(states)) * model.weights[s, b] for b in range(states)])
    got = hidden_markov.log_likelihoods(model, symbols, np.array([0, 3, 5]))
    assert abs(got[0] - np.log10(total.sum())) < 1e-9
