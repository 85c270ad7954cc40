"""Pack tokenised documents into training sequences, each document whole if it fits, by sum of squares.

Documents are placed longest first.  Each goes to the open window for which the sum, over all gap
sizes, of the squared number of windows with that gap becomes smallest; a new window is opened only
if none has room.  Windows thus spread over many different gaps, and later documents find one that
they fill.  Documents are packed by the task that reads them, in bounded groups; the few windows that
a group leaves badly filled are packed again together with those of all other groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.packing import GROUP_TOKENS, WordTokenizer, public_tokenizer
from boutique.llm.tables import read, written

END_OF_DOCUMENT = 0
# A window with a gap of more than this share is packed again.
_LOOSE = 1 / 16
_NO_WINDOW = 1 << 60
_PIECES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
_PLACED = _PIECES | {"sequence_id": pa.int64(), "offset": pa.int64(), "loose": pa.bool_()}
_PLACED_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
                  "sequence_id long, offset long, loose boolean")


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task with the words that it knows."""
    return WordTokenizer(definition)


def sum_of_squares(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset for each piece of at most `window` tokens."""
    open_windows: list[list[int]] = [[] for _ in range(window + 1)]
    # When a window leaves a gap size for a smaller one, the sum of squares grows by twice the windows
    # that have the smaller gap, less twice those that had the larger.  Full windows aren't counted.
    joined = np.zeros(window + 1, dtype=np.int64)
    joined[0] = -1
    left = np.full(window + 1, -_NO_WINDOW)
    numbers, offsets, windows = [0] * len(lengths), [0] * len(lengths), 0
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[piece]
        gap = size + int((joined[: window + 1 - size] - left[size:]).argmin())
        if open_windows[gap]:
            numbers[piece] = open_windows[gap].pop()
            joined[gap] = 2 * len(open_windows[gap])
            left[gap] = joined[gap] or -_NO_WINDOW
        else:
            gap, numbers[piece] = window, windows
            windows += 1
        offsets[piece] = window - gap
        if gap > size:
            open_windows[gap - size].append(numbers[piece])
            joined[gap - size] = left[gap - size] = 2 * len(open_windows[gap - size])
    return numbers, offsets


def _placed(pieces: list[tuple], window: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces with their places in sequences from number `first`, and how many sequences they take."""
    lengths = [piece[3] for piece in pieces]
    numbers, offsets = sum_of_squares(lengths, window)
    filled = np.bincount(numbers, weights=lengths)
    loose = (window - filled > window * _LOOSE)[numbers]
    columns = [*map(list, zip(*pieces, strict=True)), np.array(numbers) + first, offsets, loose]
    arrays = [pa.array(values, kind) for values, kind in zip(columns, _PLACED.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, list(_PLACED)), len(filled)


def _in_groups(pieces: Iterator[tuple], window: int, first: int) -> Iterator[pa.RecordBatch]:
    """Place pieces group by group, in the order in which they come."""
    group, size = [], 0
    for piece in pieces:
        group.append(piece)
        size += piece[3]
        if size >= GROUP_TOKENS:
            batch, used = _placed(group, window, first)
            yield batch
            first += used
            group, size = [], 0
    if group:
        yield _placed(group, window, first)[0]


def pack_whole_documents(documents: DataFrame, tokenizer_file: str, window: int = 2048) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most `window` tokens.

    Takes `doc_id` and `text`; other columns are ignored.  A document is its token ids (none for a
    missing or empty text) and one end-of-document id.  Only a document longer than a window is cut,
    into full windows and a rest, so every row yields a piece, also one that repeats an id or has none.
    Returns `doc_id`, `piece` (from 0), `start` (of the piece in its document), `length`, `ids` (little-endian
    unsigned 32-bit), `sequence_id` and `offset`.  Pieces lie in a sequence without gaps.  The pieces are
    stored once in the session's shared folder.  `tokenizer_file` is read by the Spark driver alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, window)):
                    part = ids[4 * start : 4 * (start + window)]
                    yield doc_id, piece, start, len(part) // 4, part

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_groups(cut(batches), window, TaskContext.get().partitionId() << 40)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        # Negative numbers, which the first round doesn't use.
        yield from _in_groups(pieces, window, -(TaskContext.get().partitionId() + 1 << 40))

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    placed = written(columns.mapInArrow(pack, _PLACED_SCHEMA), "packing")
    loose = placed.where("loose").select(*_PIECES)
    tokens = loose.agg(F.sum("length")).first()[0] or 0
    again = loose.repartition(tokens // GROUP_TOKENS + 1).mapInArrow(pack_again, _PLACED_SCHEMA)
    return placed.where("not loose").unionByName(again).drop("loose")


def whole_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in 2048-token sequences, with a checksum of its ids."""
    pieces = pack_whole_documents(read(spark, folder, "documents"), public_tokenizer())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
