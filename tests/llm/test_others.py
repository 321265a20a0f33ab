import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postrade.llm.language_id import codewords, fit_languages, identify_language
from postrade.llm.mixing import capped_targets, mix_sources, words_per_group
from postrade.llm import nearest
from postrade.llm.nearest import nearest_neighbours
from postrade.llm.page_text import extract_main_text, page_lines, shared_lines
from postrade.llm.secret_scan import find_secrets, max_window_entropy


def test_window_entropy_equals_its_definition(spark):
    r = random.Random(0)
    texts = ["".join(r.choice("abcdef0123456789"[:k]) for _ in range(n)) for k in (1, 4, 16) for n in (0, 5, 20, 21, 90)]

    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    expected = [max((entropy(t[i : i + 20]) for i in range(len(t) - 19)), default=0.0) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", max_window_entropy(F.col("t")).alias("e"))
    assert np.allclose([r.e for r in sorted(rows.collect())], expected)


def test_secrets_by_form_and_by_entropy(documents, odd_texts):
    # Credentials invented for this test.
    key = "q7Zt2LxW9vRb4KmN8sYc"
    texts = [
        f'é password = "hunter22" and token:abc and {key}.',
        "AKIA" + "Q7" * 8 + " " + "0f" * 12,
        "id 3f2504e0-4f89-11d3-9a0c-0305e82c3301 abcdefghijklmnopqrstuvwxyz0123456789",
        *odd_texts,
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(documents(list(enumerate(texts)))).collect()}
    start = texts[0].index(key)
    assert found.pop(0) == [("assign", 2, 22), ("entropy", start, start + len(key))]
    assert found.pop(1) == [("access", 0, 20), ("hex", 21, 45)]
    assert len(found) == len(texts) - 2 and not any(found.values())
    assert find_secrets(documents([])).collect() == []


def test_random_keys_of_every_alphabet_are_found(documents):
    # Keys invented at random for this test.
    r = random.Random(11)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [lower + digits, upper + "234567", digits + "ABCDEF", lower + upper + digits, lower + upper, lower, upper]
    keys = [(a, n, "".join(r.choices(a, k=n))) for a in alphabets for n in (20, 32) for _ in range(400)]
    found = {f.doc_id for f in find_secrets(documents([(i, k) for i, (_, _, k) in enumerate(keys)])).collect() if f.spans}
    share = Counter((a, n) for i, (a, n, _) in enumerate(keys) if i in found)
    assert {k: n for k in ((a, n) for a in alphabets for n in (20, 32)) if (n := share[k]) < 0.96 * 400} == {}


def test_keys_behind_a_prefix_are_found_and_names_are_not(documents):
    # Keys invented at random for this test.
    r = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz"
    keys = ["sk-QwErTyUiOpAsDfGhJkLzXcVb"]
    keys += ["sk-" + "".join(r.choices(letters + letters.upper(), k=24)) for _ in range(300)]
    keys += ["".join(r.choices(letters + letters.upper(), k=12)) + "/" + "".join(r.choices(letters + letters.upper(), k=12)) for _ in range(300)]
    names = ["quarterly_report_2026-03-16", "src/main/resources/templates", "max_files_per_trigger", "backup-20260316-0001-a", "connection-timeout-seconds"]
    found = {f.doc_id for f in find_secrets(documents(list(enumerate(keys + names)))).collect() if f.spans}
    assert 0 in found and len(found) >= 0.93 * len(keys) and max(found) < len(keys)


def test_words_run_together_are_no_secrets(documents):
    words = [
        "internationalizationsupport", "getUserAccountByIdentifier", "AbstractTransactionManagerFactory", "thequickanswertoallquestions",
        "Rechtsschutzversicherungsgesellschaft", "anticonstitutionnellement", "CONNECTIONTIMEOUTSECONDS", "src/main/resources/templates",
        "documentation2ndeditionchapter", "=" * 40, "12345678901234567890123",
    ]
    found = find_secrets(documents(list(enumerate(words)))).collect()
    assert [words[f.doc_id] for f in found if f.spans] == []
    # A key invented for this test, between words.
    mixed = "internationalization" + "x7kq2vz9wj4hb8fpt3gm" + "documentation"
    assert [s.kind for s in find_secrets(documents([(1, mixed)])).first().spans] == ["entropy"]


def test_nearest_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((8, 16)) * 3, 50, 0) + rng.standard_normal((400, 16))
    vectors[50:80] = vectors[50]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    kept = np.array([np.array(v, np.float32).astype(float) for v in vectors])
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 10 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    assert set(found) == set(range(0, 400, 10))
    for q, near in found.items():
        distance = np.sqrt(((kept - kept[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(400), distance)) if i != q][:10]
        assert sorted(near) == list(range(1, 11)) and all(abs(distance[i] - s) < 1e-9 for i, s in near.values())
        hits += len({i for i, _ in near.values()} & set(order))
    assert hits >= 0.95 * 400
    assert [i for i, _ in map(found[60].get, range(1, 11))] == list(range(50, 60))
    few = table.where("vec_id < 4")
    assert nearest_neighbours(few, few.where("vec_id = 0"), 10).count() == 3
    assert nearest_neighbours(table.limit(0), table, 10).count() == 0


def test_codewords_lie_far_apart():
    for n in (2, 4, 7, 12):
        code = codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= code.shape[1] / 4


def test_languages_of_held_out_texts(spark, documents, odd_texts):
    # Word lists that stand in for languages.
    stems = {"aa": "tion ing the and", "bb": "keit ung der und", "cc": "ción ado que los", "dd": "eux ment les dans"}
    r = random.Random(4)

    def text(lang):
        parts = stems[lang].split()
        return " ".join("".join(r.choices(parts, k=r.randint(1, 3))) for _ in range(30))

    rows = [(i, text(lang), lang, "s") for i, lang in enumerate(sorted(stems) * 40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = fit_languages(labelled.where("doc_id % 4 <> 2 OR doc_id < 40"))
    found = identify_language(labelled, model).collect()
    assert sum(f.lang == f.lang_pred for f in found) >= 0.98 * len(found)
    odd = {f.doc_id: (f.lang_pred, f.lang_score) for f in identify_language(documents(list(enumerate(odd_texts))), model).collect()}
    assert odd[0] == odd[1] == odd[8] == ("und", 0.0) and odd[3] == odd[4] and odd[3][0] != "und"
    nothing = fit_languages(labelled.limit(0))
    assert {f.lang_pred for f in identify_language(labelled, nothing).collect()} == {"und"}


def test_targets_stop_at_the_most_copies():
    assert capped_targets({"a": 10, "b": 100, None: 90}, {"a": 3, "b": 1, None: 1}, 200) == {"a": 30.0, "b": 85.0, None: 85.0}


def test_flow_fills_quotas_with_the_least_repetition():
    # The shared group can serve either source; "x" alone would need three copies.
    given = words_per_group({("x",): 10, ("x", "y"): 20, ("y",): 40}, {"x": 30, "y": 40})
    assert given == {("x",): 10, ("x", "y"): 20, ("y",): 40}
    assert sum(words_per_group({("x",): 10}, {"x": 100}).values()) == 30


def test_mix_comes_near_its_targets(spark):
    r = random.Random(5)
    rows = [(i, r.randint(0, 50), r.choice([["a"], ["b"], ["a", "b"], [None], None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    mixes = [mix_sources(docs, lambda sizes: {s: 1 + (s == "b") for s in sizes}) for _ in range(2)]
    chosen, again = ({r.doc_id: r.copies for r in m[0].collect()} for m in mixes)
    assert chosen == again and len(chosen) == 3000 and set(chosen.values()) <= {0, 1, 2, 3}
    target = {r.source: r.target for r in mixes[0][1].collect()}
    alone = sum(size * chosen[i] for i, size, s in rows if s in ([None], None))
    assert abs(alone - target[None]) <= 60
    assert abs(sum(size * chosen[i] for i, size, _ in rows) - sum(target.values())) <= 200
    chosen, targets = mix_sources(docs.limit(0), lambda sizes: {})
    assert chosen.count() == targets.count() == 0


ARTICLE = (
    '<html><head><title>t</title><style>p{}</style><script>x="</p>"</script></head><body><header>Site</header><nav><li>Menu</nav>'
    '<div class="ad big"><div>Buy</div> now</div><article><h1>A &amp; b</h1><p>One\n <b>two<br>three<p>&lt;four&gt; 1 < 2'
    '<section class="comments"><p>First!</p></section></article><footer>&copy; x</footer>'
)


def test_lines_of_an_article():
    assert [x.text for x in page_lines(ARTICLE) if x.in_article] == ["A & b", "One two three", "<four> 1 < 2"]


def test_wrappers_of_the_whole_page_keep_its_article():
    for wrapper in ('<div class="page has-sidebar">', '<form id="aspnetForm">', '<div class="sidebar-right">', '<div class="comments-open">'):
        for skip in ("", "<p>Skip</p>"):
            html = skip + wrapper + '<div class="sidebar"><article>Teaser</article></div>' + ARTICLE
            assert [x.text for x in page_lines(html) if x.in_article] == ["A & b", "One two three", "<four> 1 < 2"]


def test_articles_in_parts_of_a_page_are_not_its_text():
    for part in ('<section class="comments">', "<aside>", '<div class="related">'):
        html = f"<div>The text of the page</div>{part}<article>First!</article>"
        assert [(x.text, x.in_article) for x in page_lines(html)] == [("The text of the page", False)]
    assert page_lines('<ol class="comment-list"><li><article>First!</article></ol>') == []


def test_shared_lines_are_a_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0] + [0] * len(b) if not row else row
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    r = random.Random(9)
    for _ in range(200):
        a, b = ([r.choice("abcd") for _ in range(r.randint(0, 12))] for _ in range(2))
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == length(a, b) and all(x in rest for x in shared)


def test_short_articles_among_copies_lose_a_long_template(spark):
    page = "".join(f"<div>Template line {i}</div>" for i in range(20)) + "<div>{}</div>"
    # Three copies of each page stand in a row.
    rows = [(i, f"http://example.com/p/{i // 3}?v={i}", page.format(f"Item {i // 3}")) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: f"Item {i // 3}" for i in range(12)}


def test_pages_without_markup_lose_what_their_neighbours_share(spark):
    page = "<div>Shop of things</div><div>{}</div><div>{}</div><div>Call us</div>"
    rows = [(i, f"http://Example.com/p/{i}?x=1", page.format(f"Item {i}", f"It costs {i}")) for i in range(6)]
    rows += [(10, "http://alone.example.com/", "<p>Only page</p>"), (11, None, None), (12, "nonsense", ""), (13, "http://example.org/a", ARTICLE), (14, "http://example.org/b", ARTICLE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS host").coalesce(1)
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    article = "A & b\n\nOne two three\n\n<four> 1 < 2"
    assert found == {i: f"Item {i}\n\nIt costs {i}" for i in range(6)} | {10: "Only page", 11: "", 12: "", 13: article, 14: article}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_neighbour_search_ends_before_all_vectors_are_verified(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    ids, queries = np.arange(3000), np.arange(0, 3000, 50)
    verified = []
    in_order = nearest.ProjectionTree.neighbours

    def counted(tree, query):
        before = 0.0
        for bound, rows in in_order(tree, query):
            assert bound >= before
            before = bound
            verified.append(len(rows))
            yield bound, rows

    monkeypatch.setattr(nearest.ProjectionTree, "neighbours", counted)
    found = {(q, i) for q, i, _ in nearest.search_block(ids, vectors, queries, vectors[queries], 10)}
    assert sum(verified) < 0.7 * len(queries) * len(ids)
    true = {(q, i) for q in queries.tolist() for i in np.argsort(np.linalg.norm(vectors - vectors[q], axis=1))[1:11].tolist()}
    assert len(found & true) >= 0.95 * len(true)
