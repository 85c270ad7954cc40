"""Fingerprints of texts from chains of content words.

The documents' most frequent words are anchors: each begins a chain of the next few words that aren't.
Where a text has no anchor for a while, as in a rarer language, in code or in tables, chains begin at
the words with the lowest hashes.  The set of all chains tells running text apart even if the pages
around it are alike; its share of common elements with another text's set measures how alike the two are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boutique.llm.tables import read, stored

CHAIN_WORDS = 3
# Words after an anchor among which its chain is looked for.
CHAIN_REACH = 8
# Anchors are the most frequent words that together make up at most this share of all words.
ANCHOR_SHARE = 1 / 3
MAX_ANCHORS = 200
# In scripts without spaces, each character is a word.
_NO_WORD = (
    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    r"|(?=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u312F\u31A0-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF])"
)
# The start of a text is an anchor too, so a short text has a chain.
_START = ""


def content_words(text: Column) -> Column:
    """Lower-cased words of a text after an empty word that marks its start; a missing text has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NO_WORD), "")
    return F.concat(F.array(F.lit(_START)), words)


def frequent_words(documents: DataFrame) -> list[str]:
    """The anchors: the most frequent words in the `text` of all documents."""
    words = documents.select(F.explode(content_words(F.col("text"))).alias("word"))
    counts = stored(words.where((F.col("word") != _START) & (F.length("word") <= 40)).groupBy("word").agg(F.count("*").alias("n")))
    left = (counts.agg(F.sum("n")).first()[0] or 0) * ANCHOR_SHARE
    anchors = []
    for word, n in counts.orderBy(F.desc("n"), "word").limit(MAX_ANCHORS).collect():
        left -= n
        if left < 0:
            break
        anchors.append(word)
    return anchors


def signatures(words: Column, anchors: list[str]) -> Column:
    """Sorted distinct hashes of the chains in `content_words`.

    Of every `CHAIN_WORDS` words in a row without an anchor, the one with the lowest hash begins a chain,
    so that the chains leave no such stretch out.
    """

    def code(word: Column) -> Column:
        positive = F.shiftrightunsigned(F.xxhash64(word), 1)
        return F.when(word.isin([_START, *anchors]), -1 - positive).otherwise(positive)

    def chains(codes: Column) -> Column:
        def chain(own: Column, place: Column) -> Column:
            ahead = F.filter(F.slice(codes, place + 2, CHAIN_REACH), lambda other: other >= 0)
            row = F.slice(codes, place + 1, CHAIN_WORDS)
            lowest = F.array_min(row)
            begin = place + F.array_position(row, lowest).cast("int")
            return F.when(own < 0, F.hash(own, F.slice(ahead, 1, CHAIN_WORDS))).when(
                (lowest >= 0) & (place <= F.size(codes) - CHAIN_WORDS), F.hash(F.slice(codes, begin, CHAIN_WORDS))
            )

        return F.array_sort(F.array_distinct(F.array_compact(F.transform(codes, chain))))

    # Bound to a lambda's variable, the codes are worked out once for a text and not once for a word.
    found = F.get(F.transform(F.array(F.transform(words, code)), chains), F.lit(0))
    return F.when(F.size(words) > 1, found).otherwise(F.array().cast("array<int>"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the two sets' elements that are common to both; 1 for two empty sets.

    The sizes alone bound it, so sets are only compared if neither is empty.
    """
    common = F.size(F.array_intersect(one, other))
    return (
        F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0)
        .when((F.size(one) == 0) | (F.size(other) == 0), 0.0)
        .otherwise(common / (F.size(one) + F.size(other) - common))
    )


def similar_texts(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of different fingerprints whose likeness is at least `threshold`.

    Takes `doc_id` and `text`.  Equal fingerprints form a class, named by its smallest id; texts
    without words are in none.  Classes are partitioned by the length of their sets so that only
    neighbouring partitions can hold a pair, and meet on one of their rarest chains.  Returns `doc_id`
    and `other_id` (the classes, smaller id first) and `likeness`.
    """
    words = documents.select(F.col("doc_id").cast("long"), content_words(F.col("text")).alias("words"))
    sets = words.select("doc_id", signatures(F.col("words"), frequent_words(documents)).alias("chains")).where("size(chains) > 0")
    classes = sets.groupBy("chains").agg(F.min("doc_id").alias("doc_id"))
    chains = classes.select("doc_id", F.size("chains").alias("length"), F.explode("chains").alias("chain"))
    frequency = chains.groupBy("chain").agg(F.count("*").alias("n"))
    ordered = chains.join(frequency, "chain").groupBy("doc_id", "length").agg(F.array_sort(F.collect_list(F.struct("n", "chain"))).alias("ranked"))
    needed = F.ceil(F.col("length") * threshold - 1e-9)
    partition = F.floor(F.log("length") / -F.log(F.lit(threshold)) + 1e-9) if threshold < 1 else F.col("length")
    prefix = ordered.select(
        "doc_id", "length", partition.alias("part"), F.explode(F.slice("ranked", F.lit(1), (F.col("length") - needed + 1).cast("int"))).alias("first")
    ).select("doc_id", "length", "part", "first.chain")
    nearby = prefix.withColumn("part", F.explode(F.array(F.col("part"), F.col("part") + 1)))
    left, right = prefix.alias("l"), nearby.alias("r")
    close = F.least("l.length", "r.length") >= F.greatest("l.length", "r.length") * threshold - 1e-9
    pairs = (
        left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.chain") == F.col("r.chain")) & (F.col("l.doc_id") != F.col("r.doc_id")) & close)
        .select(F.least("l.doc_id", "r.doc_id").alias("doc_id"), F.greatest("l.doc_id", "r.doc_id").alias("other_id"))
        .distinct()
    )
    others = classes.select(F.col("doc_id").alias("other_id"), F.col("chains").alias("other_chains"))
    measured = pairs.join(classes, "doc_id").join(others, "other_id").withColumn("likeness", likeness(F.col("chains"), F.col("other_chains")))
    return measured.where(F.col("likeness") >= threshold).select("doc_id", "other_id", "likeness")


def _ranges(documents: DataFrame) -> list[int]:
    """Ids that end the ranges into which documents are dealt, a few for each shuffle partition."""
    count = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)]
    found, highest = documents.agg(F.percentile_approx("doc_id", shares, 20 * count), F.max("doc_id")).first()
    return sorted({*(found or []), highest}) if highest is not None else []


def _range_of(doc_id: Column, ends: list[int]) -> Column:
    """How many range ends lie below an id, found in two steps."""
    step = max(1, round(len(ends) ** 0.5))
    groups = [ends[i : i + step] for i in range(0, len(ends), step)]
    below = lambda values: F.size(F.filter(values, lambda end: end < doc_id))
    coarse = below(F.array(*(F.lit(group[-1]) for group in groups[:-1])).cast("array<bigint>"))
    fine = F.array(*(F.array(*map(F.lit, group)).cast("array<bigint>") for group in groups))
    return coarse * step + below(F.get(fine, coarse))


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike text, copy and next text are.

    Takes `doc_id` and `text`; other columns are ignored.  The next document is that with the next
    lower id; after the lowest comes the highest.  The edited copy ends in the beginning of the next
    text in place of its own second half.  Returns `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`,
    `edited_fingerprint`, `near_edited` and `near_next`.  A missing text is an empty one.  Rows with
    equal ids follow each other in the order of their texts; rows without an id come last.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    anchors = frequent_words(texts)
    ends = _ranges(texts)
    if ends:
        # The document at the end of a range is also the one that follows the next range.
        own = texts.withColumn("range", _range_of(F.col("doc_id"), ends))
        is_end = F.array_contains(F.array(*map(F.lit, ends)).cast("array<bigint>"), F.col("doc_id"))
        itself = F.struct("range", F.lit(False).alias("follows"))
        follower = F.struct(((F.col("range") + 1) % len(ends)).alias("range"), F.lit(True).alias("follows"))
        dealt = own.withColumn("to", F.explode(F.when(is_end, F.array(itself, follower)).otherwise(F.array(itself))))
        dealt = dealt.select("doc_id", "text", "to.range", "to.follows")
    else:
        dealt = texts.select("doc_id", "text", F.lit(0).alias("range"), F.lit(False).alias("follows"))
    order = Window.partitionBy("range").orderBy("follows", F.desc_nulls_last("doc_id"), "text")
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    signed = (
        dealt.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit("")))
        .select("*", size.cast("long").alias("n_chars"), edited.alias("edited"))
        .select(
            "*",
            F.sha2("edited", 256).alias("edited_sha256"),
            content_words(F.col("text")).alias("words"),
            content_words(F.col("edited")).alias("edited_words"),
        )
        .select(
            "doc_id", "text", "range", "follows", "n_chars", "edited_sha256",
            signatures(F.col("words"), anchors).alias("chains"),
            signatures(F.col("edited_words"), anchors).alias("edited_chains"),
        )
        .withColumn("next_chains", F.lead("chains").over(order))
    )
    return signed.where(~F.col("follows")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.array_join(F.col("chains").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_chains").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
        F.coalesce(likeness(F.col("chains"), F.col("next_chains")), F.lit(0.0)).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_edits(read(spark, folder, "documents"))
