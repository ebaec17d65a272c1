"""Turn documents into packed training sequences of token ids.

Texts are tokenized, cut into pieces that fit one sequence, and placed by best-fit
decreasing: pieces from long to short, each into the sequence with the least room that
still holds it, found through a segment tree over the free capacity. Nothing is dropped:
the pieces of a document, joined by their offsets, are exactly its token ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is split into words before byte pairs are merged, as the rank files expect.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A run that the tokenizer cannot take whole: its pattern overflows on very long white space,
#: and merging the bytes of a very long word takes time by the square of its length.
LONG_RUN = re.compile(r"\s{1024}|\S{1024}")

PACKED = "ids binary, segment_starts array<int>, positions binary, doc_ids array<long>, offsets array<int>"


class FreeRoom:
    """Open sequences by free capacity: a segment tree over capacities 0..size.

    A leaf holds the sequences that have exactly that much room, an inner node whether any
    leaf below it has one, so the tightest fit is found in log(size) steps.
    """

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least `needed`."""
        node = needed + self.leaves
        if not self.any[node]:
            while node & 1 or not self.any[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return room, sequence


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Place pieces of 1..size tokens into sequences of `size`; returns the pieces of each."""
    free = FreeRoom(size)
    sequences: list[list[int]] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = free.take(length)
        if found is None:
            found = size, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        if room > length:
            free.add(room - length, sequence)
    return sequences


def parts(text: str) -> list[str]:
    """The text, cut inside runs of white space or other characters that are very long."""
    cuts = [0, *(run.end() for run in LONG_RUN.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pack(
    spark: SparkSession,
    documents: DataFrame,
    ranks: dict[bytes, int],
    sequence_length: int = 2048,
    group_tokens: int = 1 << 22,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per packed sequence, its arrays in little-endian uint32 where binary.

    ids: token ids, at most sequence_length. segment_starts: cumulative segment lengths,
    from 0 to the number of ids. positions: position of each token in its segment,
    starting again at 0 with every segment. doc_ids and offsets: the document of each
    segment and the segment's first token within it. A repeated row is packed as often as
    it occurs; null and empty texts have no tokens and so no segment. Words and white space
    of more than a thousand characters are tokenized in parts; the ids still give the text.

    The pieces of about group_tokens tokens are packed together, which bounds memory and
    leaves at most a few sequences per group with room.
    """
    # The driver reads the vocabulary, whose size is fixed, so executors need no such file.
    vocabulary = spark.sparkContext.broadcast(ranks)

    def rows(pieces: list[np.ndarray], owners: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        sequences = best_fit(np.fromiter(map(len, pieces), np.int64, len(pieces)), sequence_length)
        for start in range(0, len(sequences), 512):
            chosen = sequences[start : start + 512]
            lengths = [[len(pieces[p]) for p in sequence] for sequence in chosen]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([np.concatenate([pieces[p] for p in s]).astype("<u4").tobytes() for s in chosen], pa.binary()),
                    pa.array([np.cumsum([0, *n]) for n in lengths], pa.list_(pa.int32())),
                    pa.array([np.concatenate([np.arange(k, dtype="<u4") for k in n]).tobytes() for n in lengths], pa.binary()),
                    pa.array([[owners[p][0] for p in s] for s in chosen], pa.list_(pa.int64())),
                    pa.array([[owners[p][1] for p in s] for s in chosen], pa.list_(pa.int32())),
                ],
                names=["ids", "segment_starts", "positions", "doc_ids", "offsets"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        pieces: list[np.ndarray] = []
        owners: list[tuple[int, int]] = []
        held = 0
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                encoded = [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(value.as_py() or "")]
                ids = encoded[0] if len(encoded) == 1 else np.concatenate(encoded)
                for offset in range(0, len(ids), sequence_length):
                    pieces.append(ids[offset : offset + sequence_length])
                    owners.append((doc_id, offset))
                held += len(ids)
                if held >= group_tokens:
                    yield from rows(pieces, owners)
                    pieces, owners, held = [], [], 0
        if pieces:
            yield from rows(pieces, owners)

    return documents.select(F.col(id_col).cast("long"), F.col(text)).mapInArrow(run, PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of 2048 token ids, with the multilingual byte-pair
    vocabulary of the folder named by TOKENIZER_DIR."""
    return pack_with_vocabulary(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)


def pack_with_vocabulary(
    spark: SparkSession, documents: DataFrame, folder: str, vocabulary: str | None = None
) -> DataFrame:
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return pack(spark, documents, read_ranks(path))
