"""Pack tokenised documents into training sequences of a fixed length.

A document's ids are those of its whole text, closed by an end id; null text counts as
empty. Only documents longer than a sequence are cut, into pieces that fill sequences
of their own, but for the first piece, which may be shorter. Short pieces are packed by
the sum-of-squares rule: a piece goes where the sum of the squared numbers of open
sequences per remaining gap becomes smallest, which keeps gaps of all sizes in stock.

Tokenising is the work. It leaves one narrow row per piece; pieces are packed in groups
of PIECES_PER_GROUP, each group largest piece first. A stock of gaps is of no use once the
pieces run out, so the smaller half of a group closes the sequences: each piece goes
where it fits most tightly. That leaves about a thousandth of the space empty.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.session import cut_lineage

RANKS_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_LENGTH = 1024
END_ID = 2
PIECES_PER_GROUP = 100_000
CLOSING_PART = 0.5
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# How byte-level BPE splits a text before merging. The lookahead matters only where
# blanks follow each other; without it, matching takes a faster path.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_BLANKS = re.compile(r"\s\s")


@cache
def _encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tuple(tiktoken.Encoding(f"bpe-{k}", pat_str=_SPLIT + end, mergeable_ranks=ranks, special_tokens=special)
                 for k, end in enumerate((r"|\s", r"|\s+(?!\S)|\s+")))


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(text: str | None, path: str) -> list[int]:
    """Token ids of a text; where a special token is spelled out, its own id stands."""
    plain, full = _encodings(path)
    text = text or ""
    encoding = full if _BLANKS.search(text) else plain
    if any(token in text for token in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def piece_starts(n: int, length: int) -> range:
    """Where the pieces of n ids start: whole pieces from the end, what is left over in front."""
    short = n % length
    return range(short - length if short else 0, n, length)


def cut_pieces(docs: DataFrame, path: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32), one row per piece of each document; `with_ids`, also its ids."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py(), path), end_id], "<u4")
                for piece, start in enumerate(piece_starts(len(ids), length)):
                    part = ids[max(start, 0):start + length]
                    rows.append((doc_id, piece, max(start, 0), len(part), zlib.crc32(part.tobytes()), part.astype(np.int32))[:len(names)])
            columns = list(zip(*rows)) or [[]] * len(names)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, f"{PIECES}, ids array<int>" if with_ids else PIECES)


def pack_sizes(sizes: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each size, which are below `length` and placed in the order given."""
    open_gaps = np.zeros(length, np.int64)
    with_gap: list[list[int]] = [[] for _ in range(length)]
    filled = 0
    sequences, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for k, size in enumerate(sizes):
        there = open_gaps[size:]
        if k < len(sizes) * (1 - CLOSING_PART):
            # Moving a sequence from gap g to g - size changes the sum of squares by
            # 2 * (open_gaps[g - size] - open_gaps[g] + 1), a new one by 2 * open_gaps[length - size] + 1.
            # A full sequence is no longer open, so open_gaps[0] stays 0.
            change = np.where(there > 0, open_gaps[:length - size] - there, len(sizes) + 1)
            best = int(change.argmin())
            fits = change[best] + 0.5 <= open_gaps[length - size]
        else:
            best = int((there > 0).argmax())
            fits = there[best] > 0
        if fits:
            gap = best + size
            open_gaps[gap] -= 1
            sequence = with_gap[gap].pop()
        else:
            gap, sequence = length, filled
            filled += 1
        sequences[k], offsets[k] = sequence, length - gap
        if gap > size:
            open_gaps[gap - size] += 1
            with_gap[gap - size].append(sequence)
    return sequences, offsets


def pack_documents(docs: DataFrame, path: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Each piece with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    `start` counts the document's ids before the piece, `offset` the sequence's. `path`
    is a file of BPE ranks that all executors can open (default: the one in TOKENIZER_DIR).
    Rows that repeat a doc_id are packed like any others.
    """
    pieces = cut_lineage(cut_pieces(docs, path or tokenizer_file(), length, end_id).withColumn("_row", F.monotonically_increasing_id()))
    whole = pieces.where(F.col("length") == length).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < length)
    groups = short.count() // PIECES_PER_GROUP + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_row"], ascending=[False, True], ignore_index=True)
        sequence, group["offset"] = pack_sizes(group["length"].tolist(), length)
        # A sequence is named after the row of its first piece.
        group["sequence_id"] = group.groupby(sequence)["_row"].transform("first")
        return group[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    packed = short.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).groupBy("_group").applyInPandas(
        pack, f"{PIECES}, sequence_id long, offset long")
    return whole.unionByName(packed)


def write_sequences(docs: DataFrame, places: DataFrame, path: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves.

    `docs` are the documents that were packed. Rows that share an id are told apart by the
    checksums of their pieces, so repeated documents are written as often as they were packed.
    """
    keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = cut_pieces(docs, path or tokenizer_file(), length, end_id, with_ids=True).dropDuplicates(keys)
    parts = places.join(pieces, [places[k].eqNullSafe(pieces[k]) for k in keys]).select("sequence_id", F.struct("offset", "ids").alias("part"))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["ids"])).alias("ids"))
