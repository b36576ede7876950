"""Pack tokenised documents into training sequences of several context sizes.

Every document is cut into full windows of the longest context size. What is
left over goes to the smallest context size that holds it, opens a window there,
and the gap is filled with shorter leftovers: whole ones while they fit, then
one cut to the exact gap. Windows are therefore full, whatever their size, but
for the last few of a task.

Full windows of one size are dealt into step groups, sets of windows with the
same number of tokens that one training step reads together. Windows are ordered
by attention cost (the sum of squared piece lengths) and dealt back and forth, so
the groups of a round cost about the same.

Packing is local to a task: token ids never cross the network, and a task holds
one buffer of leftovers and one round of groups, whatever its input. Sequence and
group numbers start from the task's number, so a repeated task repeats them.
"""

from __future__ import annotations

import base64
import functools
import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTEXT_SIZES = (128, 256, 512, 1024)


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file, once per Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("doc", "start", "ids", "doc_tokens")

    def __init__(self, doc, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc, self.start, self.ids, self.doc_tokens = doc, start, ids, doc_tokens

    def __lt__(self, other: Piece) -> bool:
        return len(self.ids) < len(other.ids)

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:n], self.doc_tokens),
                Piece(self.doc, self.start + n, self.ids[n:], self.doc_tokens))


class Packer:
    """Packs one task's documents; ``add`` and ``finish`` yield step groups of windows."""

    def __init__(self, sizes: tuple[int, ...], buffer_pieces: int, group_tokens: int, round_groups: int):
        self.sizes, self.buffer_pieces = sorted(sizes), buffer_pieces
        self.group_tokens, self.round_groups = group_tokens, round_groups
        self.left: list[Piece] = []  # shortest first
        self.full: dict[int, list[list[Piece]]] = {size: [] for size in self.sizes}

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple[int, list[list[Piece]]]]:
        longest, rest = self.sizes[-1], Piece(doc, 0, ids, len(ids))
        while len(rest.ids) >= longest:
            window, rest = rest.cut(longest)
            yield from self._close(longest, [window])
        if len(rest.ids):
            insort(self.left, rest)
        if len(self.left) >= self.buffer_pieces:
            while len(self.left) > self.buffer_pieces // 2:
                yield from self._fill()

    def _fill(self) -> Iterator[tuple[int, list[list[Piece]]]]:
        """Open a window for the longest leftover and fill its gap with shorter ones."""
        pieces = [self.left.pop()]
        used = len(pieces[0].ids)
        size = next(s for s in self.sizes if s >= used)
        while used < size and self.left:
            at = bisect_right(self.left, size - used, key=lambda p: len(p.ids))
            if at:
                pieces.append(self.left.pop(at - 1))
            else:
                head, tail = self.left.pop(0).cut(size - used)
                pieces.append(head)
                insort(self.left, tail)
            used += len(pieces[-1].ids)
        if used == size:
            yield from self._close(size, pieces)
        else:  # the leftovers have run out: cut this last window into smaller full ones
            yield from self._close_last(pieces)

    def _close_last(self, pieces: list[Piece]) -> Iterator[tuple[int, list[list[Piece]]]]:
        for size in reversed(self.sizes):
            while sum(len(p.ids) for p in pieces) >= size:
                window, used = [], 0
                while used < size:
                    piece = pieces.pop(0)
                    if len(piece.ids) > size - used:
                        piece, tail = piece.cut(size - used)
                        pieces.insert(0, tail)
                    window.append(piece)
                    used += len(piece.ids)
                yield from self._close(size, window)
        if pieces:
            yield self.sizes[-1], [pieces]

    def _close(self, size: int, pieces: list[Piece]) -> Iterator[tuple[int, list[list[Piece]]]]:
        self.full[size].append(pieces)
        if len(self.full[size]) * size >= self.group_tokens * self.round_groups:
            yield from self._deal(size)

    def _deal(self, size: int) -> Iterator[tuple[int, list[list[Piece]]]]:
        """Deal the full windows of one size into groups of like attention cost."""
        windows, self.full[size] = self.full[size], []
        windows.sort(key=lambda w: -sum(len(p.ids) ** 2 for p in w))
        n = max(1, round(len(windows) * size / self.group_tokens))
        groups: list[list[list[Piece]]] = [[] for _ in range(n)]
        for i, window in enumerate(windows):
            lap, at = divmod(i, n)
            groups[n - 1 - at if lap % 2 else at].append(window)
        yield from ((size, group) for group in groups)

    def finish(self) -> Iterator[tuple[int, list[list[Piece]]]]:
        while self.left:
            yield from self._fill()
        for size in self.sizes:
            if self.full[size]:
                yield from self._deal(size)


def _as_batch(groups: list[tuple[int, int, list[list[Piece]]]], first: int, id_type: pa.DataType) -> pa.RecordBatch:
    windows = [(group, size, w) for group, size, members in groups for w in members]
    pieces = [p for _, _, w in windows for p in w]
    lengths = np.array([len(p.ids) for p in pieces], dtype=np.int64)
    firsts = np.concatenate(([0], np.cumsum([len(w) for _, _, w in windows]))).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(lengths)))
    offsets = before[:-1] - np.repeat(before[firsts[:-1]], np.diff(firsts))
    parts = pa.StructArray.from_arrays([
        pa.array([p.doc for p in pieces], type=id_type),
        pa.array([p.start for p in pieces], type=pa.int64()),
        pa.array(lengths),
        pa.array(offsets),
        pa.array([p.doc_tokens for p in pieces], type=pa.int64()),
    ], names=["doc_id", "start", "length", "offset", "doc_tokens"])
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(first, first + len(windows))),
        pa.array([group for group, _, _ in windows], type=pa.int64()),
        pa.array([size for _, size, _ in windows], type=pa.int32()),
        pa.array([np.concatenate([p.ids for p in w]).astype("<u4").tobytes() for _, _, w in windows], type=pa.binary()),
        pa.ListArray.from_arrays(firsts.astype(np.int32), parts),
    ], names=["sequence_id", "step_group", "window_tokens", "token_ids", "pieces"])


def pack_sequences(
    docs: DataFrame,
    rank_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
    context_sizes: tuple[int, ...] = CONTEXT_SIZES,
    buffer_pieces: int = 2048,
    group_tokens: int = 32_768,
    round_groups: int = 8,
) -> DataFrame:
    """Pack every document into full sequences; one row per sequence.

    ``rank_file`` is a byte-level vocabulary in rank format, readable on every
    executor. Each document's tokens end with ``end_id``; a null or empty text is
    that one token, and repeated rows are packed once each. Other columns are
    not used. An empty table gives no sequences.

    Columns: ``sequence_id``; ``step_group``; ``window_tokens``, the length to pad
    to; ``token_ids``, little-endian unsigned 32-bit ids without padding; and
    ``pieces``, an array of ``doc_id, start, length, offset, doc_tokens`` that says
    which tokens of which document stand where. Only the last window of a task can
    be shorter than ``window_tokens``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (
        "sequence_id long, step_group long, window_tokens int, token_ids binary, "
        f"pieces array<struct<doc_id:{id_type},start:long,length:long,offset:long,doc_tokens:long>>"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(rank_file)
        packer = Packer(context_sizes, buffer_pieces, group_tokens, round_groups)
        base = TaskContext.get().partitionId() << 33
        sequences = groups = base
        end = np.array([end_id], dtype=np.uint32)
        kind = None

        def rows(found: Iterator[tuple[int, list[list[Piece]]]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, groups
            for size, members in found:
                yield _as_batch([(groups, size, members)], sequences, kind)
                sequences, groups = sequences + len(members), groups + 1

        for batch in batches:
            kind = batch.schema.field("id").type
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(tokenizer.encode_to_numpy(text.as_py() or "", disallowed_special=()), end)
                yield from rows(packer.add(doc, ids))
        yield from rows(packer.finish())

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pack, schema)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a packed set, with its own ``token_ids`` and their CRC-32."""
    pieces = sequences.select("sequence_id", "step_group", "window_tokens", F.expr(
        "inline(transform(pieces, p -> named_struct('piece', p, 'token_ids',"
        " substring(token_ids, CAST(4 * p.offset + 1 AS INT), CAST(4 * p.length AS INT)))))"))
    return pieces.select(
        "piece.doc_id", "piece.start", "piece.length", F.crc32("token_ids").alias("ids_crc32"), "piece.doc_tokens",
        "sequence_id", "piece.offset", "step_group", "window_tokens", "token_ids",
    )
