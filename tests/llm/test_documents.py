"""Operators that return a row for each document, against plain Python."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from squadlens.llm import exact_dedup, fingerprints, hidden_markov, mixing, packing, sharding, shingle_join, unigram_tokens
from squadlens.llm.cuckoo import CuckooIndex


def test_empty_tables(make_docs):
    none = make_docs([])
    for out in (exact_dedup.find_copies(none), exact_dedup.drop_copies(none), fingerprints.compare_with_edits(none),
                hidden_markov.score_texts(none, none), mixing.mix_sources(none), packing.pack_documents(none),
                sharding.assign_shards(none), shingle_join.near_duplicates(none), shingle_join.drop_near_copies(none),
                unigram_tokens.count_tokens(none)):
        assert out.count() == 0


def test_cuckoo_index_behaves_like_a_dict():
    index, plain = CuckooIndex(2), {}
    digests = [hashlib.sha256(str(n % 700).encode()).hexdigest() for n in range(3000)]
    for n, digest in enumerate(digests):
        if n % 3 == 2:
            assert index.remove(digest) == (plain.pop(digest, None) is not None)
        else:
            index.put(digest, n)
            plain[digest] = n
        assert index.get(digest) == plain.get(digest)
    assert len(index) == len(plain) and dict(map(tuple, index)) == plain


def test_exact_copies(odd_docs):
    rows = exact_dedup.find_copies(odd_docs).collect()
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    groups = Counter(t for _, t in texts)
    want = sorted(((i is None, i or 0), hashlib.sha256(t.encode()).hexdigest(), max((j for j, u in texts if u == t and j is not None), default=None), groups[t])
                  for i, t in texts)
    assert sorted(((r["doc_id"] is None, r["doc_id"] or 0), r["text_sha256"], r["keep_id"], r["group_size"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r["text"] or "" for r in kept.collect()) == sorted(groups)


def test_update_of_the_digest_index(make_docs):
    digests = exact_dedup.text_digests(make_docs([(1, "a"), (2, "b"), (3, "b"), (4, "c"), (9, "b")]))
    index = exact_dedup.build_index(digests.where("doc_id < 4"))
    later = exact_dedup.update_index(index, digests.where("doc_id > 3"), digests.where("doc_id = 2").select("text_sha256"))
    assert sorted((r["keep_id"], r["group_size"]) for r in later.collect()) == [(1, 1), (4, 1), (9, 1)]


def test_fingerprints_of_edited_texts(odd_docs):
    rows = fingerprints.compare_with_edits(odd_docs).collect()
    docs = sorted(((r["doc_id"], r["text"] or "") for r in odd_docs.where("doc_id <> 8").collect()), key=lambda r: r[0])
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    following = {1: docs[1][1], 2: "", 3: "", 4: " \n\t ", 5: "word " * 30_000, 6: "ÄÖ ünï ✓ 字"}
    for doc_id, text in docs:
        if doc_id in following:
            cut = len(text) // 4
            edited = text[:len(text) - cut] + following[doc_id][:cut]
            assert by_id[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[1]["fingerprint"] == by_id[2]["fingerprint"] and by_id[1]["near_next"] == 1.0
    assert all(0 <= r[c] <= 1 for r in rows for c in ("near_edited", "near_next"))


def test_edited_texts_are_nearer_than_others(make_docs):
    words = [f"w{n * n % 997}" for n in range(9000)]
    docs = make_docs([(i, " ".join(words[i * 45:i * 45 + 60])) for i in range(200)])
    means = fingerprints.compare_with_edits(docs).agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert means[0] > 0.2 and means[0] > 2 * means[1]


def test_near_duplicates_equal_brute_force(make_docs, odd_docs):
    base = [f"t{n * 7919 % 5003}" for n in range(400)]
    texts = [" ".join(base[:60 + k] + [f"own{k}"]) for k in range(0, 60, 4)]
    texts += [" ".join(base[200:260]), " ".join(base[200:250] + ["NEW"]).upper(), " ".join(base[200:230]), "short text", "Short  text", "", None]
    docs = make_docs(list(enumerate(texts, 10)))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, parent = {i: shingles(t) for i, t in enumerate(texts, 10)}, {i: i for i in range(10, 10 + len(texts))}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = {k: new if p == old else p for k, p in parent.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in sets.items()}
    kept = shingle_join.drop_near_copies(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(parent.values())) and kept.columns == docs.columns
    assert shingle_join.drop_near_copies(odd_docs).count() == odd_docs.count() - 1


def test_a_large_group_of_near_copies_is_linked_through_few_leaders():
    base = [f"t{n}" for n in range(150)]
    # Made up for the test: most texts have a word or two of their own.
    texts = [" ".join(f"own{k}" if n in {k * 7 % 150, k * 31 % 150} and k % 4 else w for n, w in enumerate(base)) + f" end{k}" for k in range(400)]
    sets = list(shingle_join.shingle_sets(pa.array(texts)))
    rows = pa.table({"key": [1] * 400, "class": range(400), "shingles": pa.array([x.view("int64") for x in sets], pa.list_(pa.int64()))})
    links = [(r["src"], r["dst"]) for b in shingle_join._to_leaders(iter(rows.to_batches(max_chunksize=64))) for r in b.to_pylist()]
    assert 399 <= len(links) <= 400 * shingle_join.LEADERS and len({dst for _, dst in links}) >= 399
    plain = [set(x.tolist()) for x in sets]
    assert all(100 * len(plain[a] & plain[b]) >= 75 * len(plain[a] | plain[b]) for a, b in links)


def test_long_texts_that_share_half_are_ruled_out_by_their_parities(spark):
    words = [f"w{n}" for n in range(9000)]
    # Made up for the test: the first text, one with a few words changed, a shorter part of it, and one that shares half of it.
    texts = [words[:3000], words[:2900] + words[8000:8100], words[:2300], words[:1500] + words[5000:6500]]
    sets = list(shingle_join.shingle_sets(pa.array([" ".join(t) for t in texts])))
    rows = spark.createDataFrame([(k, len(x), shingle_join.long_parities(x).tolist()) for k, x in enumerate(sets)], "id int, n long, bits array<long>")
    first = rows.where("id = 0").select(F.col("n").alias("m"), F.col("bits").alias("others"))
    for n, a, m, b in (("n", "bits", "m", "others"), ("m", "others", "n", "bits")):
        likely = rows.crossJoin(first).where(shingle_join.may_be_linked(*map(F.col, (n, a, m, b))))
        assert sorted(r["id"] for r in likely.collect()) == [0, 1, 2]


def test_mix_comes_near_its_targets(make_docs, odd_docs):
    sizes = {"a": 900, "b": 300, "c": 60, None: 240}
    docs = make_docs([(i, "w " * (1 + i % 9), source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))])
    rows = mixing.sample_copies(docs).collect()
    total = sum(r["size"] for r in rows)
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) / own[0]["target"] - 1) < 0.02
        assert own[0]["target"] <= 3 * own[0]["source_size"] and max(r["copies"] for r in own) <= 3
    assert math.isclose(sum({r["source"]: r["target"] for r in rows}.values()), total)
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in mixing.sample_copies(docs.repartition(5)).collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == sum(r["copies"] for r in rows) and mixed.columns == docs.columns
    assert mixing.sample_copies(odd_docs).count() == odd_docs.count()


def test_packing_is_an_exact_round_trip(odd_docs, make_docs):
    path, length = packing.tokenizer_file(), 64
    docs = make_docs([(i, f"number {i} " * (i % 40)) for i in range(300)]).unionByName(odd_docs.where("doc_id <> 8").withColumn("doc_id", F.col("doc_id") + 1000))
    places = packing.pack_documents(docs, path, length).cache()
    sequences = {r["sequence_id"]: r["ids"] for r in packing.write_sequences(docs, places, path, length).collect()}
    ids = {r["doc_id"]: [*packing.encode(r["text"], path), packing.END_ID] for r in docs.collect()}
    rows = places.collect()
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == part
        assert zlib.crc32(b"".join(n.to_bytes(4, "little") for n in part)) == r["ids_crc32"]
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values())) == sum(map(len, sequences.values()))
    assert max(map(len, sequences.values())) <= length
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / length + 1


def test_ids_are_those_of_the_tokenizer_file():
    path = packing.tokenizer_file()
    whole = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    for text in ("hello <|endoftext|> world", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\n b", "<|endoftext", "it's  fine\n ", "ünï 字✓ 12 345"):
        assert packing.encode(text, path) == whole.encode(text, add_special_tokens=False).ids


def test_repeated_documents_are_written_as_often_as_packed(make_docs):
    path = packing.tokenizer_file()
    docs = make_docs([(1, "one two three"), (1, "one two three"), (1, "another text"), (None, "no id"), (2, "x " * 50)])
    sequences = packing.write_sequences(docs, packing.pack_documents(docs, path, 16), path, 16).collect()
    ids = [[*packing.encode(r["text"], path), packing.END_ID] for r in docs.collect()]
    assert sorted(n for r in sequences for n in r["ids"]) == sorted(n for x in ids for n in x)
    assert all(len(r["ids"]) <= 16 for r in sequences)


def test_shards_are_even_and_keep_copies_together(make_docs, odd_docs):
    rows = sharding.assign_shards(make_docs([(i, f"text {i % 700} " * (i % 13)) for i in range(2000)]).unionByName(odd_docs), 7).collect()
    loads, shards = Counter(), {}
    for r in rows:
        loads[r["shard"]] += r["size"]
        assert shards.setdefault((r["text_crc32"], r["size"]), r["shard"]) == r["shard"]
    slots = Counter(r["shard"] for r in rows)
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, n) for s in sorted(slots) for n in range(slots[s])]
    # Two texts of the odd rows are larger than an even share and fill shards of their own.
    others = sorted(loads.values())[:5]
    assert others[-1] - others[0] < 0.02 * others[0]


def test_token_counts_equal_the_best_segmentation(odd_docs):
    scores = {b"a": -3.0, b"b": -3.0, b"ab": -4.0, b"abab": -9.0, b"ba": -3.5, b"bab": -4.5}
    trie = unigram_tokens.SegmentTrie(scores)

    def best(word):
        return max(((s + best(word[len(p):])[0], -1 + best(word[len(p):])[1]) for p, s in scores.items() if word.startswith(p)), default=(0.0, 0) if not word else (-1e9, 0))

    for word in ("", "a", "abab", "babab", "aabbaabb", "bababa"):
        assert trie.count(word) == -best(word.encode())[1]
    assert trie.count("a✓") == 4
    rows = {(r["doc_id"], r["n_bytes"]): r for r in unigram_tokens.count_tokens(odd_docs).collect()}
    assert rows[4, 0]["n_tokens"] == 0 and rows[1, 27]["n_tokens"] == 6 and rows[6, 150_000]["n_tokens"] >= 30_000


@pytest.mark.parametrize("rows_as_training", [True, False])
def test_language_model(make_docs, odd_docs, rows_as_training):
    # made-up texts in two "languages" that don't mix
    texts = [" ".join(f"{'x' if i % 2 else 'y'}{(i * 31 + k * k) % 23}" for k in range(40 + i % 9)) for i in range(300)]
    docs = make_docs(list(enumerate(texts)))
    training = docs.where("doc_id < 250") if rows_as_training else odd_docs
    counts = Counter(w for r in training.collect() for w in [*"".join(c.lower() if c.isascii() else c for c in r["text"] or "").split(), "\n"])
    total = sum(counts.values())
    rows = hidden_markov.score_texts(docs, training).orderBy("doc_id").collect()
    for r, text in zip(rows, texts):
        words = [*text.split(), "\n"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), rel_tol=1e-9)
    if rows_as_training:  # held-out texts gain from knowing the language
        assert all(r["score"] > r["base_score"] + 5 for r in rows[250:])


def test_language_model_does_not_depend_on_the_words_held(make_docs, monkeypatch):
    # made-up texts; most of their words are rare
    docs = make_docs([(i, " ".join(f"{'x' if i % 2 else 'y'}{(i * 31 + k * k) % 211}" for k in range(40))) for i in range(200)])

    def scores():
        return [r["score"] for r in hidden_markov.score_texts(docs, docs.where("doc_id < 150")).orderBy("doc_id").collect()]

    whole = scores()
    monkeypatch.setattr(hidden_markov, "HELD_WORDS", 20)
    monkeypatch.setattr(hidden_markov, "BUCKET_WORDS", 2000)
    assert scores() == pytest.approx(whole, rel=1e-4)
