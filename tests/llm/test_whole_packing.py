"""Packing of whole documents: pieces rebuild every document, and few sequences are used."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from boutique.llm.packing import public_tokenizer
from boutique.llm.whole_packing import pack_whole_documents, sum_of_squares


def plain_sum_of_squares(lengths, window):
    """Gaps left when each length, longest first, goes where the squared counts come out smallest."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        results = []
        for gap in {gap for gap in gaps if gap >= length}:
            counts = defaultdict(int)
            for other in gaps:
                counts[other] += 1
            counts[gap] -= 1
            counts[gap - length] += 1
            results.append((sum(n * n for left, n in counts.items() if left), gap))
        gap = min(results)[1] if results else window
        if results:
            gaps.remove(gap)
        gaps.append(gap - length)
    return sorted(gaps)


def test_places_are_those_of_a_plain_search():
    draw = random.Random(5)
    for window in (1, 7, 64, 100):
        lengths = [draw.randint(1, window) for _ in range(150)]
        numbers, offsets = sum_of_squares(lengths, window)
        used = defaultdict(list)
        for length, number, offset in zip(lengths, numbers, offsets):
            used[number].append((offset, length))
        gaps = []
        for parts in used.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            gaps.append(window - at)
        assert sorted(gaps) == plain_sum_of_squares(lengths, window)


def test_pieces_rebuild_the_documents_and_only_long_ones_are_cut(spark):
    draw = random.Random(6)
    words = ["the", "Ça", "ß", "!!", "n't", "42", "日本", "<|endoftext|>", "\t", "é"]
    texts = [None, "", " ", "\n\n", "x" * 3000, "same text", "same text"]
    texts += [" ".join(draw.choice(words) for _ in range(draw.randint(1, 400))) for _ in range(200)]
    rows = [(i, text, "clash", True) for i, text in enumerate(texts)] + [(None, "no id", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, loose boolean").repartition(7)
    pieces = pack_whole_documents(documents, public_tokenizer(), 256).collect()

    tokenizer = Tokenizer.from_file(public_tokenizer())
    tokenizer.encode_special_tokens = True
    parts, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        parts[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text, _, _ in rows:
        found = sorted(parts[doc_id], key=lambda piece: piece.piece)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [piece.start for piece in found] == list(range(0, len(expected), 256))
        assert [piece.piece for piece in found] == list(range(len(found)))
        assert [x for piece in found for x in np.frombuffer(piece.ids, "<u4").tolist()] == expected
        assert all(piece.length == 256 for piece in found[:-1])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(piece.length for piece in pieces)
    assert len(sequences) <= 1.02 * tokens / 256 + 1


def test_a_repeated_id_keeps_all_its_pieces(spark):
    documents = spark.createDataFrame([(1, "one"), (1, "one"), (1, "two words")], "doc_id long, text string")
    pieces = pack_whole_documents(documents, public_tokenizer()).collect()
    assert sorted(piece.length for piece in pieces) == [2, 2, 3]
    assert len({piece.sequence_id for piece in pieces}) == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_whole_documents(empty, public_tokenizer()).collect() == []
