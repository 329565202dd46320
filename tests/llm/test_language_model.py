"""The Pitman-Yor model: its seatings, its probabilities and what it makes of unseen texts."""

import math
import random

import numpy as np
import pytest

from barsmith.llm import language_model as lm


@pytest.mark.parametrize("customers,mass,discount", [(2, 0.5, 0.7), (3, 1.5, 0.7), (10, 0.5, 0.7), (60, 2.0, 0.8)])
def test_seatings_follow_their_exact_distribution(customers, mass, discount):
    ways = np.zeros((customers + 1, customers + 2))
    ways[0, 0] = 1
    for n in range(customers):
        for t in range(n + 2):
            ways[n + 1, t] = (ways[n, t - 1] if t else 0) + (n - t * discount) * ways[n, t]
    exact = ways[customers, : customers + 1] * mass ** np.arange(customers + 1)
    some = np.full(50_000, customers)
    start = np.ones(len(some), np.int64), np.full(len(some), -np.inf)
    tables, _ = lm.reseat(np.random.default_rng(3), some, *start, np.full(len(some), mass), discount, 60)
    assert np.abs(np.bincount(tables, minlength=customers + 1) / len(some) - exact / exact.sum()).max() < 0.01


def sentence(r):
    """Made-up text in which each word settles which few can follow."""
    at, out = r.randrange(50), []
    for _ in range(40):
        out.append(f"w{at}" if r.random() > 0.03 else f"rare{r.randrange(10**6)}")
        at = (at * 7 + r.randrange(3)) % 50
    return " ".join(out)


@pytest.fixture(scope="module")
def model(spark):
    r = random.Random(1)
    texts = [sentence(r) for _ in range(300)] + [None, "", "W1 w8"]
    docs = spark.createDataFrame([(t, 1.0) for t in texts], "text string, score double")
    return texts, lm.train(docs, share=1e-3)


def test_context_makes_unseen_texts_likelier(spark, model):
    texts, (restaurants, gains) = model
    r = random.Random(2)
    fresh = [sentence(r) for _ in range(50)]
    shuffled = [" ".join(r.sample(t.split(), 40)) for t in fresh]
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate([*fresh, *shuffled])], "name string, text string")
    got = {x.name: x for x in lm.score_documents(docs, restaurants, gains, "name").collect()}
    own, mixed = ([got[f"d{i}"] for i in range(a, a + 50)] for a in (0, 50))
    assert sum(x.score for x in own) > 0.75 * sum(x.base_score for x in own)
    assert all(a.score > b.score for a, b in zip(own, mixed))
    assert all(math.isclose(a.base_score, b.base_score) for a, b in zip(own, mixed))


def test_probabilities_after_a_word_add_up_to_one(model):
    """Over common words, the end, and all rare and unseen words as one."""
    _, (restaurants, gains) = model
    context = int(restaurants.dishes(lm.tokens([b"w3"])[0][:1])[0])
    seen = {r.dish: r.gain for r in gains.where(gains["context"] == context).collect()}
    seen |= {int(p % lm.PAIR): g for p, g in zip(restaurants.pairs, restaurants.gains) if p // lm.PAIR == context}
    dishes = np.arange(len(restaurants.arrivals))
    unseen = restaurants.unseen(np.full(len(dishes), context), dishes)
    assert math.isclose(sum(p * 10 ** seen.get(d, 0.0) for d, p in enumerate(unseen)), 1, rel_tol=1e-9)


def test_counts_nulls_and_empty_tables(spark, model):
    texts, (restaurants, gains) = model
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "W1\nneverseen w1", 0)], "doc_id int, text string, gain int")
    got = {r.doc_id: r for r in lm.score_documents(docs, restaurants, gains).collect()}
    n = sum(len((t or "").split()) + 1 for t in texts)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for _, r in sorted(got.items())] == [(1, 1, n), (1, 1, n), (4, 3, n)]
    assert got[1].score == got[2].score > got[3].score
    assert lm.score_documents(docs.limit(0), restaurants, gains).collect() == []
    untaught = lm.train(docs.limit(0))
    assert [(r.n_known, r.base_score) for r in lm.score_documents(docs, *untaught).collect()] == [(0, 0.0)] * 3
