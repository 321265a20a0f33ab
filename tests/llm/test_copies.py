"""Near duplicates, repeated passages and benchmark passages against brute force."""

import random
import re

from postrade.llm import decontamination, repeated_passages
from postrade.llm.decontamination import find_benchmark_phrases
from postrade.llm.near_duplicates import near_duplicates
from postrade.llm.repeated_passages import remove_repeated_passages

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed, n=120):
    """Texts over few words, with copies, small edits and common passages."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [r.choice(words) for _ in range(30)]
    texts = []
    for _ in range(n):
        kind = r.random()
        if texts and kind < 0.5:
            text = r.choice(texts).split(" ")
            for _ in range(r.randint(0, 4)):
                text[r.randrange(len(text))] = r.choice(words)
        else:
            text = [r.choice(words) for _ in range(r.choice([2, 5, 12, 40, 90]))]
        if kind > 0.8:
            text = text[:10] + passage[r.randint(0, 20) :] + text[10:]
        texts.append(" ".join(text))
    return texts


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_by_brute_force(rows):
    sets, group = [], {}
    for _, text in rows:
        w = SPACES.findall(lowered(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    ids = [i for i, _ in rows]
    group = {i: i for i in ids}
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[ids[a]], group[ids[b]]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in zip(ids, sets)}


def test_near_duplicate_groups(documents, odd_texts):
    texts = invented(1) + odd_texts + ["ONE", "One  "]
    rows = list(zip(random.Random(2).sample(range(1000), len(texts)), texts))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    assert found == groups_by_brute_force(rows)


def test_near_duplicates_across_blocks(documents, monkeypatch):
    """Clusters that are cut into parts keep all their links."""
    from postrade.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 300)
    rows = list(enumerate(invented(3)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    assert found == groups_by_brute_force(rows)


def test_near_duplicates_of_empty_tables_and_rows_without_ids(documents):
    assert near_duplicates(documents([])).collect() == []
    found = near_duplicates(documents([(None, "a b"), (4, "a b"), (None, None)])).collect()
    assert sorted(str(r.component_id) for r in found) == ["4", "4", "None"]


def kept_by_brute_force(rows):
    first, out = {}, {}
    words = {i: SPACES.findall(t or "") for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        out[i] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    return out


def test_repeated_passages(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_BYTES", 2000)
    texts = invented(5) + odd_texts + ["word " * 50]
    rows = list(zip(random.Random(6).sample(range(1000), len(texts)), texts))
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect()}
    assert found == kept_by_brute_force(rows)


def test_edges_of_a_common_passage_are_dealt_over_shards(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_BYTES", 3000)
    r, shards = random.Random(12), []

    def watched(stretches, dealt=repeated_passages.sharded):
        shards.append(dealt(stretches))
        return shards[-1]

    monkeypatch.setattr(repeated_passages, "sharded", watched)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [" ".join(f"v{r.randrange(10**6)}" for _ in range(15)) for _ in range(300)]
    texts = [f"{t} {passage} {u}" for t, u in zip(texts, texts[1:] + texts[:1])]
    texts += [t.replace("p29", "p29 x") for t in texts[:40]]
    rows = list(zip(r.sample(range(1000), len(texts)), texts))
    found = {f.doc_id: (f.text, f.n_words, f.n_removed) for f in remove_repeated_passages(documents(rows)).collect()}
    assert found == kept_by_brute_force(rows)
    sizes = shards[0].groupBy("shard").agg({"words": "count"}).collect()
    assert max(s[1] for s in sizes) < 100


def test_repeated_passages_of_empty_tables_and_rows_without_ids(documents):
    assert remove_repeated_passages(documents([])).collect() == []
    text = " ".join(f"v{i}" for i in range(20))
    found = remove_repeated_passages(documents([(None, text), (7, text), (8, text)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("7", 0), ("8", 20), ("None", 0)]


def test_benchmark_passages(spark, documents, odd_texts, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 2500)  # several sets of items
    texts = invented(7, 60) + odd_texts
    r = random.Random(8)
    items = [" ".join(r.choice(texts[:60]).split()[: r.choice([3, 9, 11, 40])]).upper() for _ in range(12)]
    items = list(enumerate([*items, None, "", "?!", items[0]])) + [(None, "w1 w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = []
    for i, text in items:
        w = word.findall(lowered(text))
        phrases += [(i, w[k : k + 10]) for k in range(max(1, len(w) - 9))] if w else []
    found = find_benchmark_phrases(documents(list(enumerate(texts))), benchmark).collect()
    assert len(found) == len(texts)
    for row in found:
        w = word.findall(lowered(texts[row.doc_id]))[:2000]
        hit, held = set(), set()
        for i, phrase in phrases:
            for k in range(len(w) - len(phrase) + 1):
                if w[k : k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    held.add(i)
        assert {j for a, b in row.spans for j in range(a, b)} == hit
        assert row["items"] == sorted(str(i) for i in held if i is not None)


def test_benchmark_passages_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.spans for r in find_benchmark_phrases(documents([(1, "a b")]), none).collect()] == [[]]
    assert find_benchmark_phrases(documents([]), none).collect() == []
