"""Source divergence: every value equals a plain count with Python's integers."""

import random
import re
from collections import Counter, defaultdict

from boutique.llm.source_terms import source_divergence

WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_divergence(rows, least_documents, top):
    counts, in_documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in WORD.findall(text)]
        sources[lang].add(source)
        counts[lang, source].update(words)
        counts[lang].update(words)
        in_documents[lang].update(set(words))
    result = []
    for lang, names in sources.items():
        terms = [term for term, n in in_documents[lang].items() if n >= least_documents]

        def shares(group):
            total = sum(counts[group][term] for term in terms)
            return {term: 1 + 10**9 * (counts[group][term] + 5) // (total + 5 * len(terms)) for term in terms}

        whole = shares(lang)
        for source in names:
            own = shares((lang, source))
            pairs = [(-sum(abs(own[t] - other[t]) for t in terms), name.encode())
                     for name in names - {source} for other in [shares((lang, name))]]
            telling = [(whole[t] - own[t], t.encode()) for t in terms if counts[lang, source][t] and own[t] > whole[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(telling)[:top]):
                result += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def test_values_equal_a_plain_count(spark):
    draw = random.Random(9)
    words = ["The", "the", "tHe", "été", "ÉTÉ", "日本語の文章", "internationalisation", "internationalised", "a", "abcdefgh", "abcdefghi",
             "x" * 40, "x" * 41, "don't", "42", "naïve\x00cafe", "€", "🙂", "end.Start", "b", "c", "d"]
    rows = []
    for _ in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", "\n", ", "]) for _ in range(draw.randint(0, 12)))
        rows.append((text.rstrip(), draw.choice(["en", "en", "en", "fr", None]), draw.choice(["b", "B", "é", "z", "", None, "a b"])))
    rows += [(None, "en", "silent"), ("", "none", "one"), ("", "none", "two"), ("Word", "alone", "one")] + [("The " * 3000, "en", "z")] * 3
    table = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, count int")
    for partitions in 1, 5:
        found = source_divergence(table.repartition(partitions), 10, 4).collect()
        assert sorted(map(tuple, found)) == plain_divergence(rows, 10, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
