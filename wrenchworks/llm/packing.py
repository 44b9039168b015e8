"""Packing tokenised documents into sequences of fixed length by best-fit decreasing."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.staging import parts_for

# The split pattern that belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No token crosses a single space between two words, so the text can be cut there.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")

# Words whose ids a Python worker remembers (about 200 bytes each).
REMEMBERED = 400_000


def pack_documents(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    group_bytes: int = 24 << 20,
) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` ids as best-fit decreasing finds.

    A document is its token ids followed by id 0; a null text is an empty one.
    Only longer documents are cut, into full sequences with the shorter rest
    first. Returns a row per piece: ``id_col``, ``piece``, ``start`` (ids of
    its document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset``.

    Pieces are dealt at random to groups of about ``group_bytes`` of text
    (larger ones where a table would have over 50,000), and each group is
    packed by itself, which leaves at most a few part-filled sequences per
    group of thousands. A task holds one row batch and the list of open
    sequences, whatever the group's size. Rows without an id are packed like
    others, and repeated rows as often as they occur. Other columns of ``docs`` are not read.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    id_type = docs.schema[id_col].dataType.simpleString()
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length(text).cast("long") + 1), F.lit(0))).first()[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                yield _pieces(some.column(0), some.column(1), encode, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins, made = OpenBins(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            seq, at = [], []
            for need in batch["length"].to_pylist():
                found = bins.tightest(need)
                if found is None:
                    found, made = (made, capacity), made + 1
                sequence, room = found
                seq.append(sequence)
                at.append(capacity - room)
                bins.open(sequence, room - need)
            extra = [pa.array(seq, pa.int64()), pa.array(at, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "sequence_id", "offset"])

    columns = f"id {id_type}, piece int, start long, length long, ids binary"
    pieces = docs.select(F.col(id_col).alias("id"), text.alias("text")).mapInArrow(cut, columns)
    return (
        pieces.repartition(parts_for(n_bytes, group_bytes), "id", "piece", "ids")
        .sortWithinPartitions(F.desc("length"), "id", "piece")
        .mapInArrow(place, f"{columns}, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )


class OpenBins:
    """Part-filled sequences by the room left in them, under a segment tree that counts those in each range of rooms."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def open(self, sequence: int, room: int) -> None:
        if room:
            self.by_room[room].append(sequence)
            self._add(room, 1)

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room that still holds ``need``."""
        count, node = self.count, need + self.leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1


def load_encoder(folder: str) -> Callable[[str], bytes]:
    """A function from text to token ids as little-endian 32-bit bytes.

    The ids are those of the byte-level tokenizer in ``byte_bpe_50k.json``.
    Words recur, so each word's ids are computed once from the rank file of
    the same vocabulary and remembered; a text that holds a special token goes
    to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [t.content for t in full.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    quick = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids_of(text: str) -> bytes:
        return np.array(quick.encode_ordinary(text), dtype="<u4").tobytes()

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids = ids_of(" " + word)
            return ids

    known = Known()

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return np.array(full.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *words = WORD_GAP.split(text)
        return ids_of(first) + b"".join(map(known.__getitem__, words))

    return encode


def _pieces(ids: pa.Array, texts: pa.Array, encode: Callable[[str], bytes], capacity: int) -> pa.RecordBatch:
    row, piece, start, length, out = [], [], [], [], []
    for i, text in enumerate(texts.to_pylist()):
        tokens = encode(text) + bytes(4)
        n = len(tokens) // 4
        at, end = 0, n % capacity or capacity
        while at < n:
            row.append(i)
            piece.append(0 if not at else piece[-1] + 1)
            start.append(at)
            length.append(end - at)
            out.append(tokens[4 * at : 4 * end])
            at, end = end, end + capacity
    columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(out, pa.binary())]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(row, pa.int64())), *columns], ["id", "piece", "start", "length", "ids"])
