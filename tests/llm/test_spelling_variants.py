"""Spelling variants against a comparison of all words, on small made-up vocabularies."""

import random

import pytest

from barsmith.llm import spelling_variants as variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    forms, rows = {}, []
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        rows.append([word, n, len(around)])
    for row in rows:
        root = row[0]
        while forms[root]:
            root = forms[root]
        form = forms[row[0]]
        row[1:] = [form, root, *row[1:], counts.get(form)]
    return sorted(map(tuple, rows))


@pytest.fixture(scope="module")
def counts():
    r = random.Random(5)
    words = {"".join(r.choice("abé") for _ in range(r.randrange(1, 7))) for _ in range(300)}
    words |= {"lettér", "letter", "leter", "lettter", "x" * 70, "x" * 71, "x" * 69 + "y", "ÿ"}
    # A way over several forms, each five times as frequent as the one before.
    words |= {"chainaaaa", "chainbaaa", "chainbbaa", "chainbbba", "chainbbbb"}
    made = {w: r.choice([1, 2, 5, 10, 25, 125]) for w in sorted(words)}
    return made | {"chainaaaa": 1, "chainbaaa": 5, "chainbbaa": 25, "chainbbba": 125, "chainbbbb": 625}


@pytest.mark.parametrize("blocks", [1 << 22, 70])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, counts, blocks):
    """With few blocks the filters are wrong very often, and the result stays the same."""
    monkeypatch.setattr(variants, "MOST_BLOCKS", blocks)
    words = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, near int")
    assert sorted(map(tuple, variants.spelling_variants(words).collect()), key=lambda r: r[0]) == expected(counts)


def test_vocabulary_lowers_only_plain_capitals(spark):
    texts = ["Letter LETTER letter's", "letter-LETTER", "Élevée ÉLEVÉE élevée", "short", None, "", "letter1"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: r.n for r in variants.vocabulary(docs, min_count=1).collect()}
    assert got == {"letter": 6, "Élevée": 1, "ÉlevÉe": 1, "élevée": 1}
    assert [r.word for r in variants.vocabulary(docs).collect()] == ["letter"]


def test_an_empty_vocabulary_has_no_variants(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
