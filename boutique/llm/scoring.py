"""Score texts with a hidden Markov language model and with plain word frequencies.

A latent state, such as a language or a topic, emits each word and moves on to the next state.
Baum-Welch training sums expected counts over all partitions of the corpus; a scaled forward
recursion gives a text's exact likelihood.  Frequent words have emission probabilities of their own.
All rarer words share one, times the word's share among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.languages import held_out
from boutique.llm.tables import read, stored
from boutique.llm.words import hash_words, text_blocks

STATES = 8
CORPUS_ROUNDS = 2
# Training starts from this many documents, chosen by a hash of their ids; then the whole corpus follows.
START_DOCUMENTS = 1000
START_ROUNDS = 12
# A word with at least this share of all tokens has its own emission probabilities (so at most 20,000 do).
EMITTED_SHARE = 1 / 20_000
# A word with at least this share is looked up in each task (at most a million are); the rest are joined.
LOCAL_SHARE = 1 / 1_000_000

_END = np.array([1], dtype=np.uint64)
# Expected counts are summed over stretches of this many tokens.
_STRETCH = 64


class Markov(NamedTuple):
    """First-state, transition and emission probabilities; `emission` has a row for each symbol."""

    first: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class Vocabulary(NamedTuple):
    """Sorted hashes of the locally known words with their counts and emission symbols, and corpus totals."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    n_symbols: int
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _tokens(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of runs of texts, each text followed by an end token, and where each text begins."""
    for first, end in text_blocks(texts):
        hashes, at = hash_words(texts[first:end], lower=True)
        yield np.insert(hashes, at[1:], _END[0]), at + np.arange(len(at))


def _texts(batch: pa.RecordBatch, column: int = 0) -> list[bytes]:
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def batch_of(hashes, counts):
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        for tokens, _ in _tokens(_texts(batch)):
            words, counts = np.unique(tokens, return_counts=True)
            both, inverse = np.unique(np.concatenate([held[0], words]), return_inverse=True)
            summed = np.bincount(inverse, np.concatenate([held[1], counts]), len(both)).astype(np.int64)
            held = both, summed
            if len(both) > 1_000_000:
                yield batch_of(*held)
                held = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(held[0]):
        yield batch_of(*held)


def _vocabulary(counts: DataFrame) -> Vocabulary | None:
    """The words that tasks look up themselves; their number has a fixed bound."""
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    if not tokens:
        return None
    end = int(_END.view(np.int64)[0])
    rows = counts.where((F.col("n") >= tokens * LOCAL_SHARE) | (F.col("word") == end)).toPandas()
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, values = hashes[order], rows["n"].to_numpy(np.int64)[order]
    emitted = (values >= tokens * EMITTED_SHARE) | (hashes == _END[0])
    symbols = np.where(emitted, np.cumsum(emitted), 0)
    return Vocabulary(
        hashes, values, symbols, int(emitted.sum()) + 1, int(tokens), int(distinct),
        int(tokens - values[emitted].sum()), int(distinct - emitted.sum()),
    )


def expected_counts(model: Markov, symbols: np.ndarray, at: np.ndarray) -> Markov:
    """Expected counts of first states, transitions and emissions (Baum-Welch's first half).

    `symbols` holds all sequences one after another; sequence i begins at at[i].
    """
    states = len(model.first)
    totals = Markov(np.zeros(states), np.zeros((states, states)), np.zeros(model.emission.shape))
    usual = np.linalg.matrix_power(model.transition, 64)[0]
    lengths = np.diff(at)
    pieces = -(-lengths // _STRETCH)
    offset = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(at[:-1], pieces) + offset * _STRETCH
    sizes = np.minimum(np.repeat(at[1:], pieces) - starts, _STRETCH)
    order = np.argsort(-sizes, kind="stable")
    for group in range(0, len(order), 4096):
        chosen = order[group : group + 4096]
        begin, size, opening = starts[chosen], sizes[chosen], offset[chosen] == 0
        active = [int(n) for n in np.searchsorted(-size, -np.arange(size[0]), side="left")]
        forward, seen = [], []
        for step, n in enumerate(active):
            own = symbols[begin[:n] + step]
            likely = model.emission[own]
            alpha = np.where(opening[:, None], model.first, usual) if not step else forward[-1][:n] @ model.transition
            alpha = alpha * likely
            forward.append(alpha / alpha.sum(1, keepdims=True))
            seen.append((own, likely))
        chances = []
        backward = np.ones((active[-1], states))
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            if len(backward) < n:
                backward = np.vstack([backward, np.ones((n - len(backward), states))])
            chance = forward[step] * backward
            scale = chance.sum(1, keepdims=True)
            chances.append(chance / scale)
            if step:
                ahead = seen[step][1] * backward
                before = forward[step - 1][:n]
                backward = ahead @ model.transition.T
                weight = (before * backward).sum(1, keepdims=True)
                totals.transition[:] += model.transition * (before.T @ (ahead / weight))
                backward /= backward.sum(1, keepdims=True)
        totals.first[:] += chances[-1][opening].sum(0)
        every = np.concatenate([own for own, _ in reversed(seen)])
        weights = np.concatenate(chances)
        for state in range(states):
            totals.emission[:, state] += np.bincount(every, weights[:, state], len(model.emission))
    return totals


def maximised(counts: Markov, prior: np.ndarray) -> Markov:
    """Probabilities from expected counts (Baum-Welch's second half); `prior` is each symbol's overall share."""
    first, transition = counts.first + 0.1, counts.transition + 0.1
    emission = counts.emission + 100 * prior[:, None]
    return Markov(first / first.sum(), transition / transition.sum(1, keepdims=True), emission / emission.sum(0))


def log10_likelihood(model: Markov, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each sequence, by the forward recursion with a scale at every step."""
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    begin, size = at[:-1][order], lengths[order]
    total = np.zeros(len(order))
    alpha = np.tile(model.first, (len(order), 1))
    for step in range(int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -step, side="left"))
        alpha = (alpha[:n] @ model.transition if step else alpha[:n]) * model.emission[symbols[begin[:n] + step]]
        scale = alpha.sum(1)
        total[:n] += np.log10(scale)
        alpha /= scale[:, None]
    result = np.empty(len(order))
    result[order] = total
    return result


def _sequences(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of many texts in one array (0 for rarer words), and where each text begins."""
    parts, starts, size = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
    for tokens, at in _tokens(texts):
        place = vocabulary.find(tokens)
        parts.append(np.where(place >= 0, vocabulary.symbols[place], 0))
        starts.append(at[1:] + size)
        size += len(tokens)
    return np.concatenate(parts), np.concatenate(starts)


def _train(corpus: DataFrame, vocabulary: Vocabulary) -> Markov:
    """Baum-Welch from a bounded start, then over the whole corpus."""
    prior = np.bincount(vocabulary.symbols, vocabulary.counts, vocabulary.n_symbols)
    prior[0] = vocabulary.rare_tokens
    prior = (prior + 0.5) / (prior + 0.5).sum()
    draw = np.random.RandomState(3)
    emission = prior[:, None] * draw.uniform(0.5, 1.5, (vocabulary.n_symbols, STATES))
    stay = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
    model = Markov(np.full(STATES, 1 / STATES), stay, emission / emission.sum(0))
    shared = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, at = _sequences(shared.value, _texts(batch))
            found = [own[a:b].astype(np.int32).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["symbols"])

    chosen = corpus.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_DOCUMENTS).distinct()
    sample = corpus.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(symbols, "symbols binary").collect()
    if sample:
        start = [np.frombuffer(row.symbols, np.int32) for row in sample]
        at = np.cumsum([0, *map(len, start)])
        for _ in range(START_ROUNDS):
            model = maximised(expected_counts(model, np.concatenate(start), at), prior)

    for _ in range(CORPUS_ROUNDS):
        current = corpus.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            model, total = current.value, None
            for batch in batches:
                found = expected_counts(model, *_sequences(shared.value, _texts(batch)))
                total = found if total is None else Markov(*(a + b for a, b in zip(total, found, strict=True)))
            if total is not None:
                # Rows below 0 hold the first states and the transitions.
                rows = np.concatenate([total.first[None], total.transition, total.emission])
                place = np.arange(len(rows)) - 1 - STATES
                used = rows.sum(1) > 0
                columns = [pa.array(place[used]), *(pa.array(column) for column in rows[used].T)]
                yield pa.RecordBatch.from_arrays(columns, ["place", *names])

        names = [f"state_{i}" for i in range(STATES)]
        schema = "place long, " + ", ".join(f"{name} double" for name in names)
        summed = corpus.select("text").mapInArrow(count, schema).groupBy("place").agg(*(F.sum(x).alias(x) for x in names))
        rows = np.zeros((1 + STATES + vocabulary.n_symbols, STATES))
        found = summed.toPandas()
        rows[found["place"].to_numpy(np.int64) + 1 + STATES] = found[names].to_numpy()
        model = maximised(Markov(rows[0], rows[1 : 1 + STATES], rows[1 + STATES :]), prior)
    return model


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probabilities of every document under word frequencies and under the hidden Markov model.

    Takes `doc_id` and `text`; other columns are ignored.  `learn_from` marks the documents to learn
    from.  Tokens are the text's words (runs without ASCII white space, A-Z lower-cased) and one end;
    a missing text is an empty one.  Returns `doc_id`, `n_tokens`, `n_known` (tokens that occur in
    training), `train_tokens`, `base_score` (word frequencies, each count raised by a half) and
    `score`.  Rows that share an id, or have none, are added up.  With nothing to learn from, every
    token is unknown and both scores are 0.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learn_from.alias("learn"))
    corpus = texts.where("learn")
    counts = stored(corpus.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    vocabulary = _vocabulary(counts)
    if vocabulary is None:
        vocabulary = Vocabulary(_END, np.zeros(1, np.int64), np.ones(1, np.int64), 2, 0, 0, 0, 0)
        model = Markov(np.ones(1), np.ones((1, 1)), np.ones((2, 1)))
    else:
        model = _train(corpus, vocabulary)
    # Without tokens, the smoothed frequency of an unknown one is 0.5 / 0.5.
    all_tokens = vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)
    rare_tokens = vocabulary.rare_tokens + 0.5 * (vocabulary.rare_distinct + 1)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        raised = np.log10(vocabulary.counts + 0.5)
        for batch in batches:
            figures, rare, symbols, starts, size = [], [], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
            for tokens, at in _tokens(_texts(batch, 1)):
                place = vocabulary.find(tokens)
                local = place >= 0
                own = np.where(local, vocabulary.symbols[place], 0)
                log_count = np.where(local, raised[place], 0.0)
                for a, b in zip(at[:-1], at[1:], strict=True):
                    known, few = local[a:b] & (vocabulary.counts[place[a:b]] > 0), local[a:b] & (own[a:b] == 0)
                    unknown = (~local[a:b]).sum()
                    figures.append((b - a, known.sum(), log_count[a:b].sum(), log_count[a:b][few].sum(), few.sum() + unknown))
                    rare.append(tokens[a:b][~local[a:b]].view(np.int64))
                symbols.append(own)
                starts.append(at[1:] + size)
                size += len(tokens)
            if not figures:
                continue
            n_tokens, known, logs, few_logs, few = (np.array(x) for x in zip(*figures, strict=True))
            base = logs - n_tokens * np.log10(all_tokens)
            likely = log10_likelihood(model, np.concatenate(symbols), np.concatenate(starts))
            score = likely + few_logs - few * np.log10(rare_tokens)
            columns = [pa.array(n_tokens), pa.array(known), pa.array(base), pa.array(score), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    figures = ["n_tokens", "n_known", "base_score", "score"]
    scored = texts.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    )
    # One row for each rare token; the first also carries the document's own figures.
    tokens = scored.select("doc_id", *figures, F.posexplode_outer("rare").alias("position", "word")).select(
        "doc_id",
        *(F.when(F.coalesce("position", F.lit(0)) == 0, F.col(x)).otherwise(0).alias(x) for x in figures),
        F.col("word").isNotNull().alias("is_rare"),
        F.coalesce("word", F.xxhash64("doc_id")).alias("word"),
    )
    counted = tokens.join(counts, "word", "left")
    found = F.when(F.col("is_rare"), F.coalesce("n", F.lit(0)))
    rare_log = F.coalesce(F.log10(found + 0.5), F.lit(0.0))
    return counted.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(found > 0, 1).otherwise(0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + rare_log).alias("base_score"),
        F.sum(F.col("score") + rare_log).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learnt from four fifths of them."""
    scored = score_texts(read(spark, folder, "documents"), ~held_out(1))
    return scored.select("doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
