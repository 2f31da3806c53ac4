"""Pack tokenized documents into training sequences by first-fit decreasing.

Documents are dealt out by a hash of their id and text into groups of about ``group_bytes`` of text, one partition
each, and every group is packed on its own. Whole sequences are cut off long documents as they
come. What remains of each document is placed, longest first, into the first sequence with
enough room, found in a tournament tree of the sequences' free space. The emptiest sequences are
then taken apart to fill the gaps of the others, and what is left of the last one is split into
sequences whose lengths are powers of two, so that nothing needs padding.

A null or empty text is a document of just the end-of-text id. Repeated rows are packed as often
as they come. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import piece_tokenizer
from .words import in_parts, texts_of

# A piece of a document: its number in the group, its first id and its length.
Piece = tuple[int, int, int]


class FreeSpace:
    """A tournament tree over the free space of sequences: each node holds the larger of its children."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Use ``length`` of the first sequence that has so much room."""
        node = 1
        while node < self.leaves:
            node *= 2
            node += self.most[node] < length
        found, self.most[node] = node - self.leaves, self.most[node] - length
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Place each piece, longest first, in the first sequence with room for it."""
    free, out = FreeSpace(len(pieces), capacity), []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0])):
        at = free.take(piece[2])
        if at == len(out):
            out.append([])
        out[at].append(piece)
    return out


def fill_gaps(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Spread the emptiest sequences over the gaps of the others; the last rest gets lengths of powers of two."""
    sequences = deque(sorted(sequences, key=lambda s: -sum(p[2] for p in s)))
    done = []
    while sequences:
        own = sequences.popleft()
        room = capacity - sum(p[2] for p in own)
        while room and sequences:
            doc, start, length = sequences[-1].pop()
            part = min(room, length)
            own.append((doc, start, part))
            room -= part
            if part < length:
                sequences[-1].append((doc, start + part, length - part))
            elif not sequences[-1]:
                sequences.pop()
        done.append(own)
    if done and (left := sum(p[2] for p in done[-1])) < capacity:
        rest = done.pop()[::-1]
        for size in (1 << k for k in reversed(range(left.bit_length())) if left >> k & 1):
            done.append([])
            while size:
                doc, start, length = rest.pop()
                part = min(size, length)
                done[-1].append((doc, start, part))
                size -= part
                if part < length:
                    rest.append((doc, start + part, length - part))
    return done


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   group_bytes: int = 16 << 20) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its token ids.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can open. ``length`` must
    be a power of two. ``ids`` holds little-endian 32-bit ids. ``doc_tokens`` counts the document's
    ids with its ``end_id``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // group_bytes) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, taken = piece_tokenizer(tokenizer).encode, TaskContext.get().partitionId() << 32
        keys, rests, totals, id_type = [], [], [], None

        def rows(doc_ids, starts, ids, total, sequences, offsets):
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, id_type), pa.array(starts, pa.int64()), pa.array(map(len, ids), pa.int64()),
                 pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(total, pa.int64()),
                 pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in in_parts(batches, 1):
            id_type, whole = batch.column(0).type, []
            for key, ids in zip(batch.column(0).to_pylist(), tokenize(texts_of(batch.column(1)))):
                ids = np.append(ids, np.uint32(end_id))
                cut = len(ids) - len(ids) % length
                whole += [(key, at, ids[at:at + length], len(ids)) for at in range(0, cut, length)]
                if cut < len(ids):
                    keys.append(key)
                    rests.append(ids[cut:].copy())
                    totals.append(len(ids))
            if whole:
                yield rows(*zip(*whole), range(taken, taken + len(whole)), [0] * len(whole))
                taken += len(whole)
        packed = fill_gaps(first_fit_decreasing([(i, 0, len(r)) for i, r in enumerate(rests)], length), length)
        for lo in range(0, len(packed), 1024):
            out = []
            for sequence in packed[lo:lo + 1024]:
                offset = 0
                for doc, start, n in sequence:
                    before = totals[doc] - len(rests[doc])
                    out.append((keys[doc], before + start, rests[doc][start:start + n], totals[doc], taken, offset))
                    offset += n
                taken += 1
            yield rows(*zip(*out))

    return (docs.select("doc_id", "text").repartition(groups, F.xxhash64(F.lit("group"), "doc_id", "text")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; ids are summed up by their CRC-32."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
