"""Pack tokenised documents into training sequences of one length by best-fit decreasing.

A document longer than a window is first cut into full windows.  What remains of each document is
placed, longest first, in the open window that it fills best; a segment tree over the remaining
capacities finds that window in a few steps.  Documents are packed in the task that reads them, in
bounded groups, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.tables import read

END_OF_DOCUMENT = 1
# Tokens that a task gathers before it packs them.
GROUP_TOKENS = 4_000_000
_CACHED_WORDS = 500_000
# Text whose words are looked up together.
_STRETCH_BYTES = 8_000_000
_SIGNS = string.punctuation.replace("'", "")
_LETTERS = re.compile("[a-zß-öø-ÿ]+").fullmatch
_ENDS_PLAIN = re.compile("[a-z0-9ß-öø-ÿ]").fullmatch
# Byte-level tokenizers show a byte that is no visible Latin-1 character as one from U+0100 on.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN_BYTES = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN_BYTES)}
_PACKED = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class Capacities:
    """Segment tree over window capacities that finds the smallest one in use of at least some size."""

    def __init__(self, largest: int):
        self._leaves = 1 << largest.bit_length()
        self._used = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, capacity: int, window: int) -> None:
        self._windows[capacity].append(window)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self._leaves
        while node:
            self._used[node] += by
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the fullest window with room for `size`."""
        used, node = self._used, size + self._leaves
        if not used[node]:
            while node > 1 and (node & 1 or not used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if used[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._change(capacity, -1)
        return capacity, self._windows[capacity].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset for each piece of at most `window` tokens."""
    capacities, windows = Capacities(window), 0
    numbers, offsets = [0] * len(lengths), [0] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = capacities.take_tightest(lengths[piece])
        if found is None:
            found = (window, windows)
            windows += 1
        capacity, numbers[piece] = found
        offsets[piece] = window - capacity
        if capacity > lengths[piece]:
            capacities.add(capacity - lengths[piece], numbers[piece])
    return numbers, offsets


class _KnownWords(dict):
    """Token ids of words as bytes; a word that is missing is encoded when it is looked up.

    A run of signs after a letter or digit is encoded apart from the word, so only the bare word is kept.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(_SIGNS)
        if bare != word and _ENDS_PLAIN(bare[-1:]):
            return self[bare] + self[word[len(bare) :]]
        if _LETTERS(word):
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(_SHOWN_BYTES)
            ids = [token.id for token in self._model.tokenize(shown)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit values.

    For tokenizers that lower-case a text, never join it across a space or line feed, and encode each
    run of letters and each run of signs by itself, byte by byte.  Each different word of a stretch of
    texts is thus looked up once, and encoded only if it isn't among the words remembered so far.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.definition = definition
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        self._known = _KnownWords(tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order; none for a missing text."""
        texts = texts.fill_null("")
        stretch = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // _STRETCH_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(texts)]
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            yield from self._encode(texts[first:last])

    def _encode(self, texts: pa.Array) -> list[bytes]:
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        words = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        different = words.values.dictionary_encode()
        encoded = [self._known[word] for word in different.dictionary.to_numpy(zero_copy_only=False)]
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        starts = np.cumsum(lengths) - lengths
        word = different.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[word])])
        every = ids[np.repeat(starts[word] - ends[:-1], lengths[word]) + np.arange(ends[-1])].tobytes()
        at = (4 * ends[words.offsets.to_numpy()]).tolist()
        return [every[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


_tokenizers: list[WordTokenizer] = []


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task with the words that it knows."""
    if not _tokenizers or _tokenizers[0].definition != definition:
        _tokenizers[:] = [WordTokenizer(definition)]
    return _tokenizers[0]


def _packed(documents: list[tuple[int | None, bytes]], window: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """All pieces of a group of documents, and the number of sequences that they fill."""
    pieces, rests = [], []
    sequences = 0
    for doc_id, ids in documents:
        tokens = len(ids) // 4
        for start in range(0, tokens, window):
            length = min(window, tokens - start)
            piece = [doc_id, start, length, tokens, ids[4 * start : 4 * (start + length)], 0, 0]
            if length == window:
                piece[5] = first_sequence + sequences
                sequences += 1
            else:
                rests.append(piece)
            pieces.append(piece)
    numbers, offsets = best_fit_decreasing([piece[2] for piece in rests], window)
    for piece, number, offset in zip(rests, numbers, offsets, strict=True):
        piece[5], piece[6] = first_sequence + sequences + number, offset
    kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    arrays = [pa.array(list(values), kind) for values, kind in zip(zip(*pieces, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names), sequences + max(numbers, default=-1) + 1


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 2048) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most `window` tokens.

    Takes `doc_id` and `text`; other columns are ignored.  A document is its token ids (none for a
    missing or empty text) and one end-of-document id, so every row yields a piece, also one that
    repeats an id or has none.  Returns `doc_id`, `start` (of the piece in its document), `length`,
    `doc_tokens`, `ids` (the piece's ids, little-endian unsigned 32-bit), `sequence_id` and `offset`.
    Pieces lie in a sequence without gaps.  `tokenizer_file` is read by the Spark driver alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 40
        group, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids += end
                group.append((doc_id, ids))
                size += len(ids) // 4
                if size >= GROUP_TOKENS:
                    packed, used = _packed(group, window, sequence)
                    yield packed
                    sequence += used
                    group, size = [], 0
        if group:
            yield _packed(group, window, sequence)[0]

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, _PACKED)


def public_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in 2048-token sequences, with a checksum of its ids."""
    pieces = pack_documents(read(spark, folder, "documents"), public_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
