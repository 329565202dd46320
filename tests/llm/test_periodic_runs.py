"""Periodic runs against a search for every period at every place, on small made-up texts."""

import random

import pytest

from barsmith.llm.periodic_runs import periodic_runs


def expected(words, min_words=6, min_repeats=4):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            after = start
            while after + period < len(words) and words[after] == words[after + period]:
                after += 1
            length = after + period - start
            if after > start and length >= max(min_words, min_repeats * period):
                run = words[start : start + length]
                if not any(run[r:] == run[:-r] for r in range(1, period)):
                    found.append((start, length, period))
            start = max(after, start + 1)
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Texts of few different words, with stretches repeated inside others; and texts without words."""
    made = []
    for seed in range(120):
        r = random.Random(seed)
        words = [r.choice("ab" if seed % 3 else "abcdefgh") for _ in range(r.randrange(60))]
        unit = [r.choice("xyz") for _ in range(r.randrange(1, 9))]
        made.append(" ".join(words + unit * r.randrange(6) + unit[:2] + words[:5]))
    return [*made, "a " * 3000, "A a A a A a A a", "one\ttwo\nthree", "ü " * 7, "\n", "", None, made[0]]


@pytest.mark.parametrize("least", [(6, 4), (3, 3)])
def test_runs_match_a_search_for_every_period(spark, texts, least):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in periodic_runs(docs, min_words=least[0], min_repeats=least[1]).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = expected(words, *least)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_other_columns_empty_tables_and_string_ids(spark):
    schema = "runs int, id int, text int, name string, body string"
    row = [(1, 2, 3, "a", "b c " * 5)] * 2
    got = periodic_runs(spark.createDataFrame(row, schema), "name", "body").collect()
    assert [(r.name, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [("a", [(0, 10, 2)], "b c")] * 2
    assert periodic_runs(spark.createDataFrame([], schema), "name", "body").collect() == []
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame(row, schema), "name", "body", min_repeats=2)
