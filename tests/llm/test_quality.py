import random
import re
from collections import Counter

from postrade.llm.quality_rules import QualityRules, fit_quality_rules, judge_quality, text_statistics


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return len(words), sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts(documents, odd_texts):
    r = random.Random(2)
    texts = [*odd_texts, *("".join(r.choice(["a", "b ", "c\n", "\t", "#", "é", "ab ", "\n"]) for _ in range(r.randint(0, 80))) for _ in range(200))]
    found = {d.doc_id: d.statistics for d in text_statistics(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        s = found[i]
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == plain_statistics(text)


def made_up_corpus(n):
    """Plain texts, and bad ones that are full of symbols, shouted or one phrase again and
    again."""
    r = random.Random(8)
    rows = []
    for i in range(n):
        words = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(r.randint(60, 200))]
        kind = i % 9 if i % 9 < 3 else None
        if kind == 0:
            words = [w + r.choice("#$%&") * 2 for w in words]
        elif kind == 1:
            words = [w.upper() for w in words]
        elif kind == 2:
            words = words[:4] * 20
        rows.append((i, " ".join(words), int(kind is None)))
    return rows


def test_learned_rules_hold_on_unseen_documents(spark, documents):
    rows = made_up_corpus(1200)
    labels = spark.createDataFrame([(i, q if i % 50 else None) for i, _, q in rows if i % 4], "doc_id long, quality int")
    docs = documents([(i, text) for i, text, _ in rows])
    rules = fit_quality_rules(docs, labels.unionAll(labels.limit(20)))
    assert 2 <= len(rules.rules) <= 6 and str(rules).startswith("reject if ")
    judged = {r.doc_id: r.rejected_by is None for r in judge_quality(docs.where("doc_id % 4 = 0"), rules).collect()}
    right = sum(judged[i] == bool(q) for i, _, q in rows if i % 4 == 0)
    assert right >= 0.98 * len(judged)


def test_nothing_to_learn_keeps_everything(spark, documents, odd_texts):
    docs = documents(list(enumerate(odd_texts)))
    good = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    for labels in (good, good.limit(0)):
        rules = fit_quality_rules(docs, labels)
        assert rules == QualityRules(()) and str(rules) == "keep all"
        assert all(r.rejected_by is None for r in judge_quality(docs, rules).collect())
    assert judge_quality(documents([]), rules).collect() == []
