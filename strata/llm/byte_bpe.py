"""Byte-level BPE: texts to token ids and back.

Text is split by a pattern, and no merge crosses the border of a piece.
Merging uses a queue made for ranks, which are small integers: one bucket of
positions per rank, and a three-level bitmap over the ranks whose buckets are
filled.  The lowest filled rank is found with three find-first-set steps,
whatever the length of the piece.  A position whose pair has changed since it
was queued is stale and skipped.  A piece of n bytes takes O(n) queue
operations, so a text without any spaces is no problem; the many short pieces
that a few documents bring along share one queue.

Token ids are stored packed, four little-endian bytes each
(``numpy.frombuffer(ids, "<u4")``).  A null text has no tokens and decodes to
an empty text.  Other columns are kept.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits texts into pieces; it belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"

#: Pieces whose ids a task remembers, and the longest piece among them.
REMEMBERED, REMEMBERED_LENGTH = 600_000, 48
#: Characters of text whose pieces are merged together, and the most pieces among them.
TOGETHER, TOGETHER_PIECES = 2_000_000, 100_000


class RankQueue:
    """Positions by merge rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * (ranks // 64 + 1)
        self.middle = [0] * (ranks // 4096 + 1)
        self.top = 0

    def push(self, rank: int, at: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(at)
            return
        self.buckets[rank] = [at]
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right."""
        i = (self.top & -self.top).bit_length() - 1
        j = i << 6 | (self.middle[i] & -self.middle[i]).bit_length() - 1
        rank = j << 6 | (self.low[j] & -self.low[j]).bit_length() - 1
        self.low[j] &= self.low[j] - 1
        if not self.low[j]:
            self.middle[i] &= self.middle[i] - 1
            if not self.middle[i]:
                self.top &= self.top - 1
        found = self.buckets.pop(rank)
        found.sort()
        return rank, found


class Codec(dict):
    """Encodes and decodes texts; as a dict it remembers the packed ids of pieces."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = [self.ranks[bytes([b])] for b in range(256)]
        self.border = max(self.tokens) + 1  # stands between pieces and merges with nothing
        self.width = self.border + 1
        self.pairs = {
            self.ranks[token[:i]] * self.width + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pieces = regex.compile(PATTERN)

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece."""
        width, pairs, queue, of_byte = self.width, self.pairs, RankQueue(self.width), self.bytes
        ids = [self.border]
        for piece in pieces:
            ids += [self.ranks[piece]] if piece in self.ranks else [of_byte[b] for b in piece]
            ids.append(self.border)
        starts = [i for i, x in enumerate(ids) if x == self.border]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pending = [pairs.get(a * width + b, -1) for a, b in zip(ids, ids[1:])]
        pending.append(-1)
        for at, rank in enumerate(pending):
            if rank >= 0:
                queue.push(rank, at)
        while queue.top:
            rank, found = queue.pop()
            for k, at in enumerate(found):
                if pending[at] != rank:
                    continue
                gone, left = after[at], before[at]
                right = after[at] = after[gone]
                before[right] = at
                ids[at], ids[gone], pending[gone] = rank, -1, -1
                pending[at] = one = pairs.get(rank * width + ids[right], -1)
                pending[left] = other = pairs.get(ids[left] * width + rank, -1)
                if one >= 0:
                    queue.push(one, at)
                if other >= 0:
                    queue.push(other, left)
                if 0 <= one < rank or 0 <= other < rank:  # the new pair goes before the rest of this bucket
                    for later in found[k + 1 :]:
                        queue.push(rank, later)
                    break
        return [[x for x in ids[a + 1 : b] if x >= 0] for a, b in zip(starts, starts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of some texts."""
        split = [self.pieces.findall(text) for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        new = list(set().union(*split) - self.keys())
        for start in range(0, len(new), TOGETHER_PIECES):
            part = new[start : start + TOGETHER_PIECES]
            for piece, ids in zip(part, self.merge([piece.encode() for piece in part])):
                self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self[piece]
        return packed

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that some packed ids stand for."""
        token = self.tokens.__getitem__
        return [b"".join(map(token, struct.unpack(f"<{len(ids) // 4}I", ids))) for ids in packed]


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> Codec:
    """One codec per Python worker, kept from task to task."""
    return Codec(rank_file)


def _slices(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose values in one column are about ``TOGETHER`` bytes long."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(batch[place]).to_pylist(), 1):
        size += length or 0
        if size >= TOGETHER or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, size = end, 0


def _with_column(df: DataFrame, source: str, name: str, convert: str, rank_file: bytes) -> DataFrame:
    """Add the binary column ``name``: ``source`` passed through a method of the codec."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)
    kept = [c for c in df.columns if c != name]
    place = df.columns.index(source)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        turn = getattr(own, convert)
        for batch in rows:
            for part in _slices(batch, place):
                values = part[place].to_pylist()
                empty = b"" if pa.types.is_binary(part[place].type) else ""
                made = pa.array(turn([empty if v is None else v for v in values]), pa.binary())
                columns = dict(zip(batch.schema.names, part.columns)) | {name: made}
                yield pa.RecordBatch.from_arrays([columns[c] for c in [*kept, name]], names=[*kept, name])
        own.clear()  # the worker lives on, and other tasks need its memory

    schema = T.StructType([*[df.schema[c] for c in kept], T.StructField(name, T.BinaryType())])
    return df.mapInArrow(batches, schema)


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of every text (replacing a column of that name)."""
    return _with_column(docs, text, ids, "encode", rank_file)


def decode(rows: DataFrame, rank_file: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that packed token ids stand for."""
    return _with_column(rows, ids, text, "decode", rank_file)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of a folder of tokenizers, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    ranks = read_ranks()
    ids = encode(docs, ranks).select("doc_id", "token_ids")
    return decode(ids, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
