"""Quality rules: word statistics, and a conditional random field that marks each line content or boilerplate.

The field is a linear chain over a document's lines with two labels.  Its weights are fitted on
documents with a quality label, every line taking the label of its document: signs of junk occur in
poor documents only, plain prose in both, so the fitted field tells the lines apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.tables import read
from boutique.llm.words import TextBlock, byte_flags, mix, text_blocks

# The field is fitted on at most this many labelled documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 2000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document stays if at least this share of its words stands in lines marked as content.
MIN_CONTENT_SHARE = 0.5

_WHITE = byte_flags(b" \t\n\r\x0b\x0c")
_CHARACTER = ~_WHITE & ~byte_flags(bytes(range(0x80, 0xC0)))
_SYMBOLS = byte_flags(b"#*$%&|<>")
_UPPER = byte_flags(bytes(range(65, 91)))
# First bytes of letters outside ASCII count as small letters.
_LOWER = byte_flags(bytes([*range(97, 123), *range(0xC3, 0xF5)]))
_MARKS = byte_flags(b"!?@^_~={}[]\\/+")
_FEATURES = 16
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class LineField(NamedTuple):
    """Weights of the chain: per feature, between neighbouring labels, and for the first label (0: boilerplate, 1: content)."""

    emission: np.ndarray
    transition: np.ndarray
    first: np.ndarray


def _per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[at[1:]] - total[at[:-1]]


def _repeats(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal one stands in the same text, and whether an earlier one does."""
    if not len(hashes):
        return np.zeros(0, bool), np.zeros(0, bool)
    keys = mix(hashes + mix(texts.astype(np.uint64)))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(keys))


class _Lines(NamedTuple):
    """Features and word counts of the lines with a word, and where each text's lines begin."""

    features: np.ndarray
    words: np.ndarray
    at: np.ndarray


def _measure(texts: list[bytes]) -> tuple[np.ndarray, _Lines]:
    """Statistics of each text (columns as in _STATS) and features of its lines."""
    block = TextBlock(texts)
    number = np.arange(len(texts))
    words = block.hashes(block.word_starts, block.word_ends)
    word_text = np.repeat(number, np.diff(block.word_at))

    in_repeat = np.zeros(len(words), dtype=bool)
    if len(words) >= 3:
        same_text = word_text[2:] == word_text[:-2]
        windows = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
        repeated = np.zeros(len(windows), dtype=bool)
        repeated[same_text] = _repeats(windows[same_text], word_text[:-2][same_text])[0]
        for step in range(3):
            in_repeat[step : len(words) - 2 + step] |= repeated

    starts, ends, line_at = block.lines()
    line_text = np.repeat(number, np.diff(line_at))
    line_words = np.searchsorted(block.word_starts, ends) - np.searchsorted(block.word_starts, starts)
    filled = line_words > 0
    starts, ends, line_text, line_words = starts[filled], ends[filled], line_text[filled], line_words[filled]
    again = _repeats(block.hashes(starts, ends), line_text)[1]
    at = np.searchsorted(line_text, np.arange(len(texts) + 1))

    text_starts, text_ends = block.text_starts[:-1], block.text_starts[1:] - 1
    stats = np.column_stack([
        np.diff(block.word_at),
        block.count(_CHARACTER, text_starts, text_ends),
        block.count(_SYMBOLS, text_starts, text_ends),
        _per_text(again, at),
        _per_text(in_repeat, block.word_at),
    ])

    characters = np.maximum(block.count(_CHARACTER, starts, ends), 1)
    upper, lower = block.count(_UPPER, starts, ends), block.count(_LOWER, starts, ends)
    symbols = block.count(_SYMBOLS, starts, ends) / characters
    marks = block.count(_MARKS, starts, ends) / characters
    same_as_last = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
    first_word = np.searchsorted(block.word_starts, starts)
    stutter = (same_as_last[first_word + line_words] - same_as_last[np.minimum(first_word + 1, len(words))]) / line_words
    capitals = upper / np.maximum(upper + lower, 1)
    letters = (upper + lower) / characters
    features = np.column_stack([
        np.ones(len(starts)), symbols > 0, symbols > 0.05, symbols > 0.15, marks > 0.03, marks > 0.1,
        capitals > 0.3, capitals > 0.7, stutter > 0.1, stutter > 0.5, again, line_words < 4,
        line_words > 12, letters < 0.6, letters < 0.3, in_repeat_share(in_repeat, first_word, line_words) > 0.5,
    ]).astype(np.float32)
    return stats, _Lines(features, line_words, at)


def in_repeat_share(in_repeat: np.ndarray, first_word: np.ndarray, line_words: np.ndarray) -> np.ndarray:
    """Share of each line's words that stand in a repeated three-word window."""
    total = np.concatenate([[0], np.cumsum(in_repeat)])
    return (total[first_word + line_words] - total[first_word]) / line_words


def fit_line_field(documents: list[tuple[np.ndarray, int]], steps: int = 150) -> LineField | None:
    """Fit the field by gradient ascent on the exact likelihood of all label sequences.

    `documents` pairs a document's line features with its label.  None if they don't hold both labels.
    """
    documents = sorted((d for d in documents if len(d[0])), key=lambda d: -len(d[0]))
    if len({label for _, label in documents}) < 2:
        return None
    lengths = np.array([len(features) for features, _ in documents])
    labels = np.array([label for _, label in documents])
    # Both labels count alike, however rare one of them is.
    weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean()) / lengths / len(labels)
    active = [int((lengths > t).sum()) for t in range(lengths[0])]
    steps_features = [np.stack([documents[i][0][t] for i in range(n)]) for t, n in enumerate(active)]
    emission, transition, first = np.zeros((_FEATURES, 2)), np.zeros((2, 2)), np.zeros(2)
    momentum = [np.zeros_like(x) for x in (emission, transition, first)]
    for _ in range(steps):
        scores = [np.exp(x @ emission) for x in steps_features]
        forward = [scores[0] * np.exp(first)]
        forward[0] /= forward[0].sum(1, keepdims=True)
        step = np.exp(transition)
        for t in range(1, len(active)):
            alpha = (forward[-1][: active[t]] @ step) * scores[t]
            forward.append(alpha / alpha.sum(1, keepdims=True))
        gradients = [-0.001 * x for x in (emission, transition, first)]
        backward = np.ones((active[-1], 2))
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            if len(backward) < n:
                backward = np.vstack([backward, np.ones((n - len(backward), 2))])
            chance = forward[t] * backward
            chance /= chance.sum(1, keepdims=True)
            truth = np.eye(2)[labels[:n]]
            gradients[0] += steps_features[t].T @ ((truth - chance) * weight[:n, None])
            if t == 0:
                gradients[2] += ((truth - chance) * weight[:n, None]).sum(0)
                break
            ahead = scores[t] * backward
            pair = forward[t - 1][:n, :, None] * step * ahead[:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            gradients[1] += ((truth[:, :, None] * truth[:, None, :] - pair) * weight[:n, None, None]).sum(0)
            backward = ahead @ step.T
            backward /= backward.sum(1, keepdims=True)
        for value, speed, gradient in zip((emission, transition, first), momentum, gradients, strict=True):
            speed *= 0.9
            speed += gradient
            value += speed
    return LineField(emission, transition, first)


def best_labels(field: LineField, features: np.ndarray) -> list[int]:
    """The likeliest label sequence of one document's lines (Viterbi decoding; ties go to content)."""
    (stay_0, to_1), (to_0, stay_1) = field.transition.tolist()
    back, score_0, score_1 = [], 0.0, 0.0
    for position, (own_0, own_1) in enumerate((features @ field.emission).tolist()):
        if position == 0:
            score_0, score_1 = own_0 + field.first[0], own_1 + field.first[1]
            continue
        from_0, from_1 = score_0 + stay_0 > score_1 + to_0, score_0 + to_1 > score_1 + stay_1
        back.append((0 if from_0 else 1, 0 if from_1 else 1))
        score_0, score_1 = (
            own_0 + (score_0 + stay_0 if from_0 else score_1 + to_0),
            own_1 + (score_0 + to_1 if from_1 else score_1 + stay_1),
        )
    labels = [0 if score_0 > score_1 else 1]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def _labelled_lines(documents: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, int]]:
    """Line features of a bounded sample of labelled documents."""
    sample = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality"))
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(FIT_DOCUMENTS)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(0).cast(pa.binary()).to_pylist()]
            lines = [_measure([text])[1].features.astype(np.uint8).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), batch.column(1)], ["lines", "quality"])

    joined = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    found = joined.select("text", "quality").mapInArrow(run, "lines binary, quality int").collect()
    return [(np.frombuffer(x.lines, np.uint8).reshape(-1, _FEATURES).astype(np.float32), x.quality) for x in found]


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Word statistics and a verdict for every document.

    Takes `doc_id` and `text` of the documents and `doc_id` and `quality` (0 or 1) of the labels;
    other columns are ignored.  Words are runs without ASCII white space.  Returns `doc_id`,
    `n_words`, `word_chars`, `n_symbols` (of ``#*$%&|<>``), `n_dup_lines`, `n_repeat_words` (words in
    three-word windows that occur twice), `base_failed` (under 50 words, or over half of them
    repeated), `content_share` (of the words, in lines marked as content) and `kept`.  A missing text
    has no words and fails.  Without labels of both kinds, all lines count as content.
    """
    field = fit_line_field(_labelled_lines(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            parts, shares = [np.zeros((0, len(_STATS)), np.int64)], []
            for first, end in text_blocks(texts):
                stats, lines = _measure(texts[first:end])
                parts.append(stats)
                for low, high in zip(lines.at[:-1], lines.at[1:], strict=True):
                    words = lines.words[low:high]
                    marked = best_labels(field, lines.features[low:high]) if field and high > low else np.ones(high - low)
                    shares.append(float(words @ np.asarray(marked) / words.sum()) if high > low else 0.0)
            columns = [pa.array(column.astype(np.int64)) for column in np.concatenate(parts).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(shares, pa.float64())], ["doc_id", *_STATS, "content_share"]
            )

    measured = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{name} long" for name in _STATS) + ", content_share double"
    )
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and quality verdict of all documents, with the line model fitted on their labels."""
    return judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
