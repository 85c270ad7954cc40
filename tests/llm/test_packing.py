"""Packing: pieces rebuild every document exactly, and windows are full."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from boutique.llm import packing
from boutique.llm.packing import WordTokenizer, best_fit_decreasing, pack_documents, public_tokenizer


def plain_best_fit(lengths, window):
    free = []
    for length in sorted(lengths, reverse=True):
        room = [(left, i) for i, left in enumerate(free) if left >= length]
        if room:
            free[min(room)[1]] -= length
        else:
            free.append(window - length)
    return sorted(free)


def test_segment_tree_places_pieces_as_a_plain_search_does():
    draw = random.Random(3)
    for window in (1, 7, 64, 100):
        lengths = [draw.randint(1, window) for _ in range(300)]
        numbers, offsets = best_fit_decreasing(lengths, window)
        used = defaultdict(list)
        for length, number, offset in zip(lengths, numbers, offsets):
            used[number].append((offset, length))
        for parts in used.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= window
        free = [window - sum(length for _, length in parts) for parts in used.values()]
        assert sorted(free) == plain_best_fit(lengths, window)


def test_pieces_rebuild_the_tokenised_documents(spark):
    draw = random.Random(4)
    syllables = ["the", "Ça", "lo", "ß", "!!", "n't", "'s", "42", "É", "日本", "<|endoftext|>", "\t", "é", "Σ", "fi"]
    texts = [None, "", " ", "\n\n", "A", "İstanbul ΑΣ ΑΣ.", "x" * 3000]
    texts += ["".join(draw.choice(syllables) + draw.choice(["", " ", "\n"]) for _ in range(draw.randint(1, 3000))) for _ in range(40)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", None)]
    pieces = pack_documents(
        spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), public_tokenizer(), 256
    ).collect()
    tokenizer = Tokenizer.from_file(public_tokenizer())
    tokenizer.encode_special_tokens = True
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        documents[piece.doc_id][piece.start] = ids
        assert piece.offset not in sequences[piece.sequence_id]
        sequences[piece.sequence_id][piece.offset] = piece.length
    for doc_id, text, _ in rows:
        ids = [x for _, part in sorted(documents[doc_id].items()) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at <= 256


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, public_tokenizer()).collect() == []


def test_words_are_encoded_as_in_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "_STRETCH_BYTES", 500)
    draw = random.Random(5)
    # Made-up texts of letters, digits, signs and marks that may join what stands before them.
    characters = [chr(i) for i in range(0x20, 0x180)] + list("\n\t\r   aeinst''...,,!“”…\u0301\u0338Σςﬁ日٣")
    texts = [None, "", "it's, don't. x's! 'tis “so”, 1999. a\u0338= =\u0338."]
    texts += ["".join(draw.choices(characters, k=draw.randint(1, 200))) for _ in range(500)]
    with open(public_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    for text, ids in zip(texts, WordTokenizer(definition).encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_signs_follow_it():
    with open(public_tokenizer(), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    list(tokenizer.encode(pa.array(["Harbour harbour, harbour. HARBOUR! (harbour", "harbour. harbour,"])))
    assert sorted(tokenizer._known) == ["!", "(harbour", ",", ".", "harbour"]
