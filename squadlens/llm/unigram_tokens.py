"""Token counts of documents under a unigram tokenizer, by dynamic programming on a trie.

A text is split into pre-tokens as byte-level BPE does. Each is segmented into pieces of a
given vocabulary so that the product of the pieces' probabilities is largest. The best
segmentation of a prefix doesn't depend on what follows, so distinct pre-tokens are
inserted into a trie, and every prefix they share is computed once. A pre-token's number
of tokens is stored when it is first inserted; after that, it is looked up.

The vocabulary file has ranks, not probabilities. These follow from the ranks by Zipf's
law. No tokenizer is trained.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MOST_NODES = 1_000_000
UNCOVERED = 100.0


def zipf_scores(path: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a file of BPE ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class SegmentTrie:
    """The best segmentation of every prefix of the words inserted so far.

    A node stands for a prefix. It has the score and the number of pieces of the prefix's
    best segmentation; of equally good ones, that with fewer pieces counts. A byte that no
    piece covers is a piece by itself, at a price that keeps it from being chosen otherwise.
    """

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=0)
        self.clear()

    def clear(self) -> None:
        self.edges: dict[int, int] = {}
        self.best: list[float] = [0.0]
        self.pieces: list[int] = [0]
        self.terminals: dict[str, int] = {}

    def count(self, word: str) -> int:
        """The number of pieces in the best segmentation of a word."""
        if (known := self.terminals.get(word)) is None:
            known = self.terminals[word] = self._insert(word.encode())
        return known

    def _insert(self, word: bytes) -> int:
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            edge = node << 8 | byte
            if (after := self.edges.get(edge)) is None:
                after = self.edges[edge] = len(self.best)
                score, pieces = self._extend(word, end, path)
                self.best.append(score)
                self.pieces.append(pieces)
            node = after
            path.append(node)
        return self.pieces[node]

    def _extend(self, word: bytes, end: int, path: list[int]) -> tuple[float, int]:
        best, pieces = -math.inf, 0
        for start in range(max(0, end - self.longest), end):
            if (score := self.scores.get(word[start:end])) is not None:
                before = path[start]
                score += self.best[before]
                if score > best or score == best and self.pieces[before] < pieces - 1:
                    best, pieces = score, self.pieces[before] + 1
        if best == -math.inf:
            before = path[end - 1]
            return self.best[before] - UNCOVERED, self.pieces[before] + 1
        return best, pieces


@cache
def _trie(path: str) -> SegmentTrie:
    return SegmentTrie(zipf_scores(path))


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_pre_tokens, n_tokens) for every row; null text counts as empty.

    `path` is a file of BPE ranks that all executors can open (default: the one in the
    folder TOKENIZER_DIR). Each task keeps a trie of bounded size and shuffles nothing.
    """
    file = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(file)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                words = PRE_TOKEN.findall(text)
                rows.append((len(text.encode()), len(words), sum(map(trie.count, words))))
                if len(trie.best) > MOST_NODES:
                    trie.clear()
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_pre_tokens", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_pre_tokens long, n_tokens long")
