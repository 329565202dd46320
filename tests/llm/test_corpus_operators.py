"""The corpus operators on small made-up documents, against plain Python, and on odd rows."""

import collections
import hashlib
import html
import os
import random
import re
import time

import numpy as np
import pytest

from barsmith.llm import (
    decontamination, html_text, line_dedup, mixing, near_duplicates, personal_data, quality_model, quality_rules, repeated_text,
    token_counts,
)

WORD = "[^\x20\x09-\x0d]+"


def words(n, seed, of=400):
    r = random.Random(seed)
    return [f"w{r.randrange(of)}" for _ in range(n)]


def table(spark, texts, **columns):
    rows = [(i, t, *(values[i] for values in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in columns))


@pytest.fixture(scope="module")
def edited():
    """Texts of four families, each with copies that differ in up to eight words, and repeated rows."""
    texts = []
    for family in range(4):
        base = words(120, family, 5000)
        for k in range(12):
            own = list(base)
            for at in random.Random(k).sample(range(120), k % 9):
                own[at] = f"x{k}"
            texts.append(" ".join(own))
    return [*texts, texts[0], "", None, "one two", "One  two", "\n"]


def test_near_duplicates_match_all_pairs(spark, edited):
    sets = []
    for t in edited:
        w = re.findall(WORD, (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, edited), percent=85).collect()}
    assert [got[i].component_id for i in range(len(edited))] == group
    assert [got[i].n_shingles for i in range(len(edited))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())


def test_links_across_blocks_of_a_large_cluster(spark, edited, monkeypatch):
    whole = near_duplicates.near_duplicates(table(spark, edited), percent=85).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    assert sorted(near_duplicates.near_duplicates(table(spark, edited), percent=85).collect()) == sorted(whole)


def assert_repeats_are_cut(rows, texts, length):
    raw = [(t or "").encode() for t in texts]
    count = collections.Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    assert len(rows) == len(texts)
    for r in rows:
        b = raw[r.doc_id]
        gone = {k for i in range(len(b) - length + 1) if count[b[i : i + length]] > 1 for k in range(i, i + length)}
        assert bytes(r.kept) == bytes(x for k, x in enumerate(b) if k not in gone) and r.n_removed == len(gone)


@pytest.mark.parametrize("common", [10_000, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON_ANCHOR", common)
    passage = " ".join(words(30, 1))
    texts = [f"{' '.join(words(20, i + 50))} {passage[i:]} é{i}" for i in range(6)] + ["ab" * 200, passage, passage, "", None, "kurz"]
    assert_repeats_are_cut(repeated_text.without_repeats(table(spark, texts), length=60, anchor=16).collect(), texts, 60)


def test_no_task_indexes_all_texts_around_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "COMMON_ANCHOR", 20)
    search = repeated_text._search

    def bounded(length):
        run = search(length)

        def checked(batches):
            pieces = collections.Counter()
            for batch in batches:
                pieces.update(batch.column("key").to_pylist())
                assert max(pieces.values(), default=0) <= 20
                yield from run(iter([batch]))

        return checked

    monkeypatch.setattr(repeated_text, "_search", bounded)
    passage = "x".join(words(20, 1))[:70]
    texts = [f"{' '.join(words(20, i + 50, 10**6))} {i} {passage} {i} {' '.join(words(20, i + 500, 10**6))}" for i in range(100, 200)]
    rows = repeated_text.without_repeats(table(spark, texts), length=60, anchor=16).collect()
    assert_repeats_are_cut(rows, texts, 60)


def test_benchmark_passages_and_their_removal(spark):
    item = words(25, 777)
    texts = [" ".join(words(30, i) + item[i : i + 12] + words(5, i + 90)) for i in range(10)]
    texts += ["Short, item! here", " ".join(item[:9]), "", None, " ".join(item * 3).upper()]
    items = spark.createDataFrame([("b", " ".join(item)), ("a", " ".join(item)), ("c", "short ITEM"), ("d", ""), ("e", None)], "item_id string, text string")
    got = decontamination.benchmark_passages(table(spark, texts), items)
    got = got.withColumn("clean", decontamination.without_spans(got["text"], got["spans"]))
    rows = {r.doc_id: r for r in got.collect()}
    for i in range(10):
        assert [(s.first, s.last) for s in rows[i].spans] == [(30, 42)] and rows[i]["items"] == ["a", "b"]
        assert rows[i].clean.split() == texts[i].split()[:30] + texts[i].split()[42:]
    assert rows[10]["items"] == ["c"] and rows[10].clean == "! here"
    assert [len(rows[i].spans) for i in (11, 12, 13)] == [0, 0, 0] and rows[13].n_words == 0
    assert [(s.first, s.last) for s in rows[14].spans] == [(0, 75)]


def test_rules_policies_and_ablation(spark):
    texts = [" ".join(words(80, 1, 10**6)), " ".join(["a b c"] * 40), " ".join(w + "###" for w in words(60, 2, 10**6)), "few words", "", None]
    ledger = quality_rules.rule_ledger(table(spark, texts)).cache()
    kept = ledger.where(quality_rules.passes("failed_rules", quality_rules.POLICIES["v2"])).collect()
    assert [r.doc_id for r in kept] == [0]
    rows = {r.doc_id: r for r in ledger.collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[2].n_symbols, rows[5].n_words) == (120, 120, 180, 0)
    effect = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(ledger, quality_rules.POLICIES["v2"]).collect()}
    assert effect == {"too_few_words": (3, 3), "repeated_word_windows": (1, 1), "symbols": (1, 1)}


def test_shared_lines_go_and_copied_documents_stay(spark):
    texts = [f"Own line number {i} of some length here\nAll rights reserved." for i in range(12)] + ["All rights reserved."] * 3 + [None]
    sites = [f"s{i}" for i in range(12)] + ["s0", "s1", None, None]
    rows = {r.doc_id: r for r in line_dedup.without_shared_lines(table(spark, texts, source=sites)).collect()}
    assert rows[3].clean_text == "Own line number 3 of some length here" and rows[3].n_removed == 1
    assert rows[12].clean_text == "All rights reserved." and rows[15].clean_text is None
    few = line_dedup.without_shared_lines(table(spark, texts, source=sites), min_sites=14)
    assert few.where("n_removed > 0").count() == 0


def test_shared_lines_go_from_short_pages_too(spark):
    shared = ["All rights reserved by the owners of this site.", "Subscribe to our newsletter for more."]
    texts = ["\n".join([f"Own {i}", "", *shared]) for i in range(12)] + ["\n".join([shared[0], " ", shared[1]])]
    rows = {r.doc_id: r for r in line_dedup.without_shared_lines(table(spark, texts, source=[f"s{i}" for i in range(13)])).collect()}
    assert all(rows[i].clean_text == f"Own {i}\n" and rows[i].n_removed == 2 for i in range(12))
    assert rows[12].clean_text == texts[12] and rows[12].n_removed == 0


def test_subset_sums_are_exact():
    for seed in range(30):
        r = random.Random(seed)
        sizes = sorted(r.sample(range(1, 300), 12))
        counts = [r.randrange(1, 60) for _ in sizes]
        budget = r.randrange(sum(s * c for s, c in zip(sizes, counts)))
        taken = mixing.subset_sum(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert abs(sum(s * t for s, t in zip(sizes, taken)) - budget) <= sizes[0]


def test_mix_reaches_its_targets_twice_alike(spark):
    texts = [" ".join(words(random.Random(i).randrange(1, 40), i)) for i in range(600)] + ["", None]
    sources = [("a", "b", "c", None)[i % 7 % 4] for i in range(602)]
    docs = table(spark, texts, source=sources)
    rows = mixing.mix_sources(docs).collect()
    taken, size, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        taken[sources[r.doc_id]] += r.taken
        size[sources[r.doc_id]] += r["size"]
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-3
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


def test_personal_data_is_found_and_redacted(spark):
    """The addresses, numbers and the password are made up."""
    texts = ["Mail a.b@x.example.com or +1 (555) 555-0100.", "Host 10.0.0.256 and 10.0.0.255", "4111 1111 1111 1111 4111111111111112", "é plain", "", None, "1" * 20_000]
    found = personal_data.personal_data(table(spark, texts))
    names = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.found if s.base] for r in found.collect()}
    assert names[0] == [("email", 5, 22), ("phone", 26, 43)] and names[1] == [("ip", 20, 30)]
    assert names[3] == names[4] == names[5] == names[6] == []
    joined = table(spark, texts).join(found, "doc_id").where("doc_id = 0")
    clean = joined.select(personal_data.redacted(joined["text"], joined["found"])).first()[0]
    assert clean == "Mail [email] or [phone]."


def test_numbers_are_found_by_grouping_or_name(spark):
    """The numbers are made up."""
    texts = ["In 2020 555-010-0199 rang", "(555) 010-0199, 123-45-6789.", "Telephone number: 5550100", "Part 5550100 of 100 200 3000", "+1 (555) 555-0100"]
    rows = personal_data.personal_data(table(spark, texts)).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.found if personal_data.KINDS[s.kind] == "number"] for r in rows}
    assert found == {0: ["555-010-0199"], 1: ["(555) 010-0199", "123-45-6789"], 2: ["5550100"], 3: [], 4: []}


def test_rare_named_secrets_are_found_among_many_paths(spark):
    """The password and the paths are made up."""
    texts = [f"see /usr/share/{'/'.join(words(4, i))} or mail a{i}@example.com" for i in range(300)] + ["password = Made-Up-Horse-Battery-1"]
    rows = personal_data.personal_data(table(spark, texts), sample_rows=40).where("doc_id = 300").collect()
    assert [(personal_data.KINDS[s.kind], s.start, s.end) for s in rows[0].found] == [("secret", 11, 34)]


def test_trees_find_data_that_no_check_confirms(spark):
    """The keys and numbers are made up. Keys are named in most texts and bare in some;
    numbers follow a word that elsewhere stands before phone numbers, or a plain one."""
    r = random.Random(7)
    texts, known = [], []
    for i in range(600):
        key = "".join(r.choice("0123456789abcdef") for _ in range(40))
        number = str(r.randrange(10**7, 10**8))
        before, value, after = (
            ("token = ", key, ""), ("reach us at ", f"+1 (555) 555-{r.randrange(10**4):04}", ""), ("made of ", "longwordsofletters" + "abcde"[i % 5], " parts"),
            ("the token = ", key, " is old"), ("please reach us at ", f"+1 (555) 555-{r.randrange(10**4):04}", " soon"), ("part ", number, " of it"),
        )[i % 6] if i % 30 else [("we found ", key, " there"), ("reach us at ", number, " soon")][i // 30 % 2]
        texts.append(before + value + after)
        known.append(None if before in ("made of ", "part ") else (len(before), len(before) + len(value)))
    docs = table(spark, texts)

    def quality(found):
        spans = {(row.doc_id, (s.start, s.end)) for row in found.collect() for s in row.found}
        wanted = {(i, span) for i, span in enumerate(known) if span}
        return len(spans & wanted) / len(wanted), len(spans & wanted) / len(spans)

    recall, precision = quality(personal_data.personal_data(docs))
    recall_by_checks, _ = quality(personal_data.personal_data(docs, precision=2.0))
    # A payment card number that a key happens to hold takes its place.
    assert recall_by_checks < 0.96 and recall > 0.99 and precision > 0.99


def test_many_matches_in_one_text(spark):
    """The addresses are made up."""
    text = "a@b.example " * 50_000
    found = personal_data.personal_data(table(spark, [text])).first().found
    assert len(found) == 50_000 and (found[-1].start, found[-1].end) == (len(text) - 12, len(text) - 1)


def test_line_model_separates_held_out_texts():
    def text(i):
        own = [" ".join(words(12, 10 * i + k, 10**5)) for k in range(3)]
        return "\n".join(own if i % 3 else [own[0], " ".join(w + "$$$" for w in own[1].split()), own[2]]).encode()

    texts, labels = [text(i) for i in range(300)], np.array([int(i % 3 > 0) for i in range(300)])
    model = quality_model.fit(texts[:200], labels[:200])
    scores = model.score(texts[200:])
    assert np.mean((scores >= 0.3) == labels[200:]) > 0.97
    assert 0 <= model.score([b"", b"\n"])[0] <= 1


def test_marginals_match_enumeration():
    scores, change = np.array([0.3, -1.0, 0.7]), np.array([[0.5, -0.2], [0.1, 0.9]])
    weight = {}
    for code in range(8):
        y = [code >> k & 1 for k in range(3)]
        weight[tuple(y)] = np.exp(sum(s * v for s, v in zip(scores, y)) + sum(change[a, b] for a, b in zip(y, y[1:])))
    total = sum(weight.values())
    chance, _, log_total = quality_model.marginals(scores, change, np.array([0, 3]))
    assert np.isclose(log_total, np.log(total))
    assert np.allclose(chance[:, 1], [sum(w for y, w in weight.items() if y[k]) / total for k in range(3)])


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_of_lines_add_up(spark, rule):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["One line\n\n\nTwo über lines\n", "x", "", None, "a " * 5000]
    rows = {r.doc_id: r for r in token_counts.token_counts(table(spark, texts), file, rule=rule).collect()}
    assert all(sum(s.n_tokens for s in r.sections) == r.n_tokens for r in rows.values())
    assert [s.end for s in rows[0].sections] == [9, 10, 11, 27] and rows[3].n_tokens == 0
    assert token_counts.section_counts(np.array([3, 6]), np.array([4, 6]), rule).tolist() == {"start": [2, 0], "end": [1, 1], "most": [1, 1] if rule != "start" else []}[rule]


def test_main_text_of_pages():
    """A made-up page with every kind of side element."""
    body = "This is the story of a town and of the people who lived in it for a hundred years."
    page = (
        f"<html><head><title>T</title></head><body><header>Site</header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use the cookies</div>"
        f"<article><h1>A &amp; B</h1><p>{body}<br>Short.</p><form>Subscribe to the news</form><script>var a='</p>'</script><p>{body} <b>bo</b>ld</p></article>"
        f"<section id=comments><article><p>{body}</p></article></section><aside>{body}</aside><footer>&copy; x"
    )
    assert html_text.main_text(page) == f"A & B {body} Short. {body} bold"
    assert html_text.main_text(f"<div><a href=x>Menu of the site</a></div><h2>Title</h2><p>{body}</p>") == f"Title {body}"
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<<<", "<!-- x")] == [""] * 5


BODY = "This is the story of a town and of the people who lived in it for a hundred years."


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><p>{}</p></div>",
    "<article class='post category-social'><p>{}</p></article><div class=site-footer>All the rights are with the owner of this page</div>",
    "<body><form id=aspnetForm><nav><a href=x>Home</a></nav><article><p>{}</p></article></form><section id=comments><article>So it is</article></section>",
    "<body><form><div><p>{}</p></div></form>",
    "<html><head><title>T</title><meta charset=utf-8><body><p>{}</p>",
    "<svg class='a/b' /><p>{}</p><svg><text>x</text></svg>",
])
def test_wrappers_and_open_tags_lose_no_text(page):
    assert html_text.main_text(page.format(BODY)) == BODY


def test_short_paragraphs_and_other_languages_are_main_text():
    assert html_text.main_text("<article><h2><a href=x>A linked heading</a></h2><p>Who is there?</p><p>Nobody.</p></article>") == "A linked heading Who is there? Nobody."
    polish = "Miasto leży nad rzeką, która każdej wiosny zalewa okoliczne pola oraz drogi prowadzące do lasu."
    assert html_text.main_text(f"<div><a href=x>Strona główna</a></div><div><p>{polish}</p></div>") == polish


def test_a_marked_teaser_does_not_stand_for_the_page():
    teaser = "<article class=teaser><a href=x>Another story</a></article>"
    page = f"<div class=content><h1>Town</h1><p>{BODY}</p><p>{BODY}</p><p>{BODY}</p></div>{teaser}<div><a href=y>Next page</a></div>"
    assert html_text.main_text(page) == f"Town {BODY} {BODY} {BODY}"
    linked = f"<article><h2><a href=x>Town</a></h2><p>{BODY}</p><ul><li><a href=y>First source</a></li></ul></article>"
    assert html_text.main_text(linked) == f"Town {BODY} First source"


@pytest.mark.parametrize("unit", ["<a", "<a b='", '<p c="', "<svg ", "<a =", "</script ", "<!-", "<div class=box-"])
def test_broken_pages_take_time_in_proportion_to_their_length(unit):
    """A page of a million characters would take minutes if each tag were searched to the end."""
    start = time.process_time()
    html_text.main_text(f"<p>{BODY}</p>" + unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 20


def test_quotes_outside_of_values_hide_no_text():
    assert html_text.main_text(f"<p title=\"x\"\">{BODY}</p><p title='a>b'>{BODY}</p>") == f"{BODY} {BODY}"


def test_pages_on_whole_tables(spark):
    """Against a plain reading of the given pages, which all mark their article."""
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "pages.parquet"))
        got = {r.page_id: r for r in html_text.page_text(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()}
        for r in pages.collect():
            article = re.search(r"<article>(.*?)(?:</article>|$)", r.html or "", re.S)
            plain = re.sub(r"</?(?:b|i|a|em|strong)\b[^>]*>", "", article[1] if article else "")
            expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", plain)).split())
            assert got[r.page_id].text == expected and got[r.page_id].n_chars == len(expected)


OPERATORS = {
    "tokens": lambda docs: token_counts.token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
    "page": lambda docs: html_text.extract_text(docs, "text"),
    "near": near_duplicates.near_duplicates,
    "repeats": repeated_text.without_repeats,
    "lines": line_dedup.without_shared_lines,
    "mix": mixing.mix_sources,
    "rules": quality_rules.rule_ledger,
    "personal": personal_data.personal_data,
    "benchmark": lambda docs: decontamination.benchmark_passages(docs, docs.selectExpr("id item_id", "text")),
    "score": lambda docs: quality_model.score_documents(docs, quality_model.fit([b"a b"], np.array([1]))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_clashing_columns_and_empty_tables(spark, name):
    """Every row comes back once, whatever the other columns are called."""
    texts = [None, "", "\n\n", "a", "a", "é" * 900, "the same words " * 3000, "the same words " * 3000]
    rows = [(i, t, None if i % 3 else "s", None, i, "x", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, id string, key int, size string, component string")
    assert sorted(r.doc_id for r in OPERATORS[name](docs).collect()) == list(range(len(texts)))
    assert OPERATORS[name](docs.limit(0)).count() == 0
