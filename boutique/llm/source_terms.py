"""Compare the words of each source with those of its language and of the other sources.

Words are counted by sorting pointers.  Over the Arrow buffer that holds a batch of texts, a pointer is
set to the start of every word; a multikey quicksort orders the pointers by eight bytes of their words
at a time and goes on only where words are longer, so that equal words stand together.  Each run of
equal words gives its number of occurrences and of documents.  Spark adds the runs of all batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boutique.llm.tables import read, stored, written

# Share of a term in a group: this many times its smoothed relative frequency, plus one.
_SCALE, _SMOOTHING = 1_000_000_000, 5
# Texts that are sorted at once, in bytes; a longer one is sorted alone.
_SORTED_BYTES = 16_000_000
# Counts compared in one task, cells of a table of terms and sources, and sources compared with all others.
_SHARD_ROWS, _CELLS, _BLOCK = 500_000, 4_000_000, 64

_KEY_BYTES = 8
_KEPT_BYTES = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(_KEY_BYTES + 1)], dtype=np.uint64)


def _word_bytes() -> np.ndarray:
    """For each byte its value in a word, with A-Z in lower case, or 0 if it separates words."""
    values = np.zeros(256, dtype=np.uint8)
    values[0x80:] = np.arange(0x80, 0x100)
    values[ord("a") : ord("z") + 1] = values[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return values


_WORD_BYTES = _word_bytes()


def word_pointers(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word; `text` is 0 between words, and no word crosses a bound between documents."""
    inside = text != 0
    continued = np.zeros(len(text) + 1, dtype=bool)
    continued[1:-1] = inside[:-1] & inside[1:]
    continued[bounds] = False
    starts = np.flatnonzero(inside & ~continued[:-1])
    return starts, np.flatnonzero(inside & ~continued[1:]) + 1 - starts


def equal_runs(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray,
               document: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, length, group, occurrences and documents of the different words of each group.

    Takes pointers in the order of documents; `text` is followed by at least eight more bytes.
    """
    characters = np.ndarray(len(text) - _KEY_BYTES + 1, dtype=">u8", buffer=text, strides=(1,))
    run, depth = group, 0
    while len(starts):
        left = lengths - depth
        key = characters[starts + depth].astype(np.uint64) & _KEPT_BYTES[np.minimum(left, _KEY_BYTES)]
        order = np.lexsort((key, run))
        starts, lengths, group, document = starts[order], lengths[order], group[order], document[order]
        key, run, left = key[order], run[order], left[order]
        run = np.cumsum(np.append(False, (run[1:] != run[:-1]) | (key[1:] != key[:-1])))
        done = left <= _KEY_BYTES
        if done.any():
            ends, documents = run[done], document[done]
            first = np.append(True, ends[1:] != ends[:-1])
            at = np.flatnonzero(first)
            new_document = first | np.append(True, documents[1:] != documents[:-1])
            yield (starts[done][at], lengths[done][at], group[done][at], np.diff(np.append(at, len(ends))),
                   np.add.reduceat(new_document.astype(np.int64), at))
        starts, lengths, group, document, run = (x[~done] for x in (starts, lengths, group, document, run))
        depth += _KEY_BYTES


def _words(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text[places]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)
        codes: dict[tuple[str, str], int] = {}
        groups = np.array([codes.setdefault(pair, len(codes)) for pair in
                           zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)])
        langs, sources = (pa.array(names, pa.string()) for names in zip(*codes, strict=True))
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SORTED_BYTES, side="right")) - 1)
            text = np.zeros(offsets[last] - offsets[first] + _KEY_BYTES, dtype=np.uint8)
            text[:-_KEY_BYTES] = _WORD_BYTES[data[offsets[first] : offsets[last]]]
            bounds = offsets[first : last + 1] - offsets[first]
            starts, lengths = word_pointers(text, bounds)
            document = np.searchsorted(bounds, starts, side="right") - 1
            for starts, lengths, group, count, documents in equal_runs(text, starts, lengths, groups[first:last][document], document):
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(group)), sources.take(pa.array(group)), _words(text, starts, lengths),
                     pa.array(count, pa.int64()), pa.array(documents, pa.int64())],
                    ["lang", "source", "term", "count", "documents"])
            first = last


def _share(count: str, total: str) -> Column:
    """A term's share in whole numbers, from its count, the count of all terms and their number `terms`."""
    return F.expr(f"1 + {_SCALE}BD * ({count} + {_SMOOTHING}) div ({total} + {_SMOOTHING} * terms)")


def _differences(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """Summed differences of all shares for each two sources of a language, by their `place` in it.

    Terms are dealt to shards of bounded size.  A task compares some sources with all others over the
    terms of one shard; terms that a source lacks have its `missing_share`.
    """
    shards = shares.count() // _SHARD_ROWS + 1
    blocks = F.explode(F.sequence(F.lit(0), ((F.col("sources") - 1) / _BLOCK).cast("int"))).alias("block")
    missing = sources.select("lang", "place", F.lit(None).cast("string").alias("term"), F.col("missing_share").alias("share"),
                             "sources", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    present = shares.select("lang", "place", "term", "share", "sources", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))
    dealt = missing.unionByName(present).select("lang", "place", "term", "share", "shard", blocks)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, _, block = key
        lacking = rows["term"].isna().to_numpy()
        usual = rows[lacking].sort_values("place")["share"].to_numpy()
        present = rows[~lacking].sort_values("term")
        places, shares = present["place"].to_numpy(), present["share"].to_numpy()
        terms = pd.factorize(present["term"])[0]
        compared = np.arange(block * _BLOCK, min(len(usual), (block + 1) * _BLOCK))
        sums = np.zeros((len(compared), len(usual)), dtype=np.int64)
        step = _CELLS // len(usual) + 1
        for first in range(0, terms.max(initial=-1) + 1, step):
            here = slice(*np.searchsorted(terms, (first, first + step)))
            table = np.tile(usual, (terms[here][-1] - first + 1, 1))
            table[terms[here] - first, places[here]] = shares[here]
            for row, place in enumerate(compared):
                sums[row] += np.abs(table - table[:, place : place + 1]).sum(axis=0)
        return pd.DataFrame({"lang": lang, "place": np.repeat(compared, len(usual)),
                             "other": np.tile(np.arange(len(usual)), len(compared)), "value": sums.ravel()})

    parts = dealt.groupBy("lang", "shard", "block").applyInPandas(compare, "lang string, place long, other long, value long")
    return parts.where("place != other").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """How far each source's choice of words is from the other sources of its language, and by which words.

    Takes `text`, `lang` and `source`; other columns are ignored, missing values count as empty texts, and
    repeated rows count each time.  A word is a run of letters A-Z, in either case, and of any
    characters beyond ASCII.  A language's terms are the words in at least `least_documents` of its
    documents.  A term's share in a group of documents is its smoothed frequency per billion terms.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`.  In part `pair`, the item is another source of
    the language and the value the sum of the differences of all terms' shares.  In part `term`, the
    items are the `top` terms that the source uses more than its language does, by the difference.  The
    result has a row for each two sources of a language, so it grows with the square of their number.
    """
    columns = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = columns.mapInArrow(_counted, "lang string, source string, term string, count long, documents long")
    word = Window.partitionBy("lang", "term")
    counts = written(
        counted.repartition("lang", "term").groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .select("lang", "source", "term", "count", F.sum("documents").over(word).alias("in_documents"),
                F.sum("count").over(word).alias("lang_count"))
        .where(F.col("in_documents") >= least_documents), "source-terms")
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = (counts.groupBy("lang", "term").agg(F.max("lang_count").alias("count"))
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total")))
    by_lang = Window.partitionBy("lang")
    sources = stored(
        columns.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumns({"place": F.row_number().over(by_lang.orderBy("source")) - 1, "sources": F.count("*").over(by_lang),
                      "missing_share": F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0)}))
    shares = counts.join(sources, ["lang", "source"]).withColumns(
        {"share": _share("count", "total"), "lang_share": _share("lang_count", "lang_total")})

    def ranked(values: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    names = sources.select("lang", "place", "source")
    others = names.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = _differences(sources, shares).join(names, ["lang", "place"]).join(others, ["lang", "other"])
    telling = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(telling, "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of each language, and the terms that tell each source apart."""
    return source_divergence(read(spark, folder, "documents"))
