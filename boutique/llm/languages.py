"""Language of texts from unigram piece models that sum over every segmentation of a word.

Each language has a probability for each piece of a public vocabulary.  The probability of a word is
the sum, over all ways to cut it into pieces, of the product of the pieces' probabilities; a forward
recursion over the word's characters computes it, for many words of one length at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.packing import public_tokenizer
from boutique.llm.tables import fitted_in_task, read
from boutique.llm.words import mix

# Piece probabilities are fitted on at most this many labelled documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 2000
FIT_ROUNDS = 3
# A longer run of letters is scored in parts of this many.
LONGEST_WORD = 24
UNDETERMINED = "und"

_WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
_CACHED_WORDS = 500_000
_BASE = np.uint64(0x100000001B3)
# Probability of a character that is no piece of the vocabulary, in any language.
_UNKNOWN = 1e-7


class PieceModel(NamedTuple):
    """Languages, sorted hashes of the pieces, their probabilities by language, and each language's share."""

    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray
    shares: np.ndarray
    longest: int


def _letter_runs(text: str) -> list[str]:
    """Runs of letters.  One of fractions or Roman numeral signs alone, which the expression takes for letters, is none."""
    return [run for run in _WORD.findall(text) if run.isalpha() or any(map(str.isalpha, run))]


def vocabulary_pieces(model_file: str) -> list[str]:
    """Pieces of a sentencepiece vocabulary that consist of letters, lower-cased, without the word mark."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model_file)
    pieces = {processor.id_to_piece(i).lstrip("▁").lower() for i in range(processor.vocab_size())}
    return sorted(piece for piece in pieces if piece.isalpha() and len(piece) <= LONGEST_WORD)


def _codes(words: list[str]) -> np.ndarray:
    """Characters of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), -1)


def _piece_hashes(pieces: list[str]) -> np.ndarray:
    hashes = np.zeros(len(pieces), dtype=np.uint64)
    for i, piece in enumerate(pieces):
        for code in _codes([piece])[0].astype(np.uint64):
            hashes[i] = mix(hashes[i : i + 1] * _BASE + code)[0]
    return hashes


def _matches(model: PieceModel, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(start, end, words, pieces) of every piece that occurs in words of one length, by start."""
    last = len(model.hashes) - 1
    for start in range(codes.shape[1]):
        hashes = np.zeros(len(codes), dtype=np.uint64)
        for end in range(start + 1, min(codes.shape[1], start + model.longest) + 1):
            hashes = mix(hashes * _BASE + codes[:, end - 1])
            at = np.minimum(np.searchsorted(model.hashes, hashes), last)
            words = np.flatnonzero(model.hashes[at] == hashes)
            yield start, end, words, at[words]


def _forward(model: PieceModel, codes: np.ndarray, matches: list) -> np.ndarray:
    """Summed probability of every prefix of every word, in each language."""
    sums = np.zeros((codes.shape[1] + 1, len(codes), len(model.languages)))
    sums[0] = 1
    for start, end, words, pieces in matches:
        if end == start + 1:
            sums[end] += sums[start] * _UNKNOWN
        sums[end][words] += sums[start][words] * model.chances[pieces]
    return sums


def word_scores(model: PieceModel, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language."""
    scores = np.zeros((len(words), len(model.languages)))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for first in range(0, len(places), 20_000):
            part = places[first : first + 20_000]
            codes = _codes([words[i] for i in part]).astype(np.uint64)
            scores[part] = np.log(_forward(model, codes, _matches(model, codes))[-1])
    return scores


def fit_pieces(counts: dict[str, Counter], documents: dict[str, int], pieces: list[str]) -> PieceModel | None:
    """Fit each language's piece probabilities to its word counts by expectation maximisation.

    Every segmentation of a word counts by its probability.  None without a language or a piece.
    """
    languages = sorted(language for language in counts if counts[language])
    if not languages or not pieces:
        return None
    hashes = _piece_hashes(pieces)
    order = np.argsort(hashes)
    lengths = np.array([len(piece) for piece in pieces])[order]
    start = np.repeat((0.03**lengths)[:, None], len(languages), axis=1)
    shares = np.array([documents[language] for language in languages], dtype=float)
    model = PieceModel(languages, hashes[order], start / start.sum(0), shares / shares.sum(), int(lengths.max()))
    words = sorted(set().union(*(counts[language] for language in languages)))
    weights = np.array([[counts[language][word] for language in languages] for word in words], dtype=float)
    word_lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    groups = []
    for length in np.unique(word_lengths):
        places = np.flatnonzero(word_lengths == length)
        codes = _codes([words[i] for i in places]).astype(np.uint64)
        groups.append((codes, weights[places], list(_matches(model, codes))))
    for _ in range(FIT_ROUNDS):
        expected = np.full(model.chances.shape, 0.01)
        for codes, weight, matches in groups:
            before = _forward(model, codes, matches)
            after = np.zeros_like(before)
            after[-1] = weight / before[-1]
            for begin, end, found, piece in reversed(matches):
                through = after[end][found] * model.chances[piece]
                after[begin][found] += through
                if end == begin + 1:
                    after[begin] += after[end] * _UNKNOWN
                through *= before[begin][found]
                for column in range(len(languages)):
                    expected[:, column] += np.bincount(piece, through[:, column], minlength=len(expected))
        model = model._replace(chances=expected / expected.sum(0))
    return model


def _fitted(documents: DataFrame, pieces: list[str]) -> PieceModel | None:
    """Model of a bounded sample of documents with `text` and `lang`."""
    sample = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
        .where("text IS NOT NULL AND lang IS NOT NULL")
    )
    chosen = sample.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = Counter(_letter_runs(text.lower()))
                columns = [pa.array([language] * len(words)), pa.array(list(words)), pa.array(list(words.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays([columns[0].cast(pa.string()), columns[1].cast(pa.string()), columns[2]], ["lang", "word", "n"])

    joined = sample.join(F.broadcast(chosen), "doc_id")
    counted = joined.select("text", "lang").mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))

    def fit(rows: Iterator[dict]) -> PieceModel | None:
        counts: dict[str, Counter] = {}
        for row in rows:
            counts.setdefault(row["lang"], Counter())[row["word"]] = row["n"]
        return fit_pieces(counts, {language: sum(words.values()) for language, words in counts.items()}, pieces)

    return fitted_in_task(counted, fit)


class _WordTable:
    """Scores of the words that a worker has met, up to a fixed number of words."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(self._model.languages)))

    def total(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Summed word scores of each list of words."""
        new = list(set().union(*texts).difference(self._rows))
        if len(self._rows) + len(new) > _CACHED_WORDS and self._rows:
            self._clear()
            return self.total(texts)
        if new:
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new)), strict=True))
            self._scores = np.concatenate([self._scores, word_scores(self._model, new)])
        row = self._rows.__getitem__
        return [self._scores[np.fromiter(map(row, words), dtype=np.int64, count=len(words))].sum(0) for words in texts]


def identify_languages(documents: DataFrame, labelled: DataFrame, model_file: str) -> DataFrame:
    """Predicted language of every document.

    `labelled` has `doc_id`, `text` and `lang`; rows without text or language teach nothing.  Of
    `documents` only `text` is used for a prediction; `doc_id` is passed on.  Returns `doc_id`,
    `lang_pred` (a language of `labelled`) and `score` (its probability, 0 to 1).  A text that is
    missing or has no letter, or any text if nothing was labelled, gives ``und`` with score 0.  Ties
    go to the language that sorts first.  `model_file` is read by the Spark driver alone.
    """
    model = _fitted(labelled, vocabulary_pieces(model_file))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = _WordTable(model) if model else None
        for batch in batches:
            predicted, scores = [], []
            for first in range(0, len(batch), 256):
                texts = [_letter_runs((text or "").lower()) for text in batch.column(1)[first : first + 256].to_pylist()]
                if not table:
                    predicted += [UNDETERMINED] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                for words, total in zip(texts, table.total(texts), strict=True):
                    total = total + np.log(model.shares)
                    best = int(np.argmax(total))
                    predicted.append(model.languages[best] if words else UNDETERMINED)
                    scores.append(float(1 / np.exp(total - total[best]).sum()) if words else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(remainder: int):
    """Whether a document belongs to the fifth that models don't learn from: its id's checksum decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learnt from four fifths of them."""
    documents = read(spark, folder, "documents")
    predicted = identify_languages(documents, documents.where(~held_out(0)), public_tokenizer("piece_bpe_32k.model"))
    return predicted.select("doc_id", held_out(0).alias("held_out"), "lang_pred", "score")
