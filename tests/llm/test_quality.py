"""Text measures against a plain recount, and limits that follow their group."""

import re
from collections import Counter

import numpy as np

from transitlens.session import materialize
from transitlens.llm.quality import judge, measure


def expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


def test_measures(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abcd") + ["x\n", "#*é", "\U0001F600"], n)) for n in rng.integers(0, 60, 60)]
    texts += [None, "", " \n\n ", "a", "a b", "a b c", "a a a a", "\x0bq\x0c\r", "x y z \x1c", "l \nl \nl\n", "w " * 20000]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id int, text string, lang string, n_words string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_limits_follow_their_group(spark):
    rng = np.random.default_rng(4)
    plain = lambda: " ".join(f"w{x}" for x in rng.integers(0, 10**6, 80))
    marked = lambda: " ".join(f"w{x}#%" for x in rng.integers(0, 10**6, 80))
    rows = [(i, plain(), "en", "news") for i in range(200)] + [(200, marked(), "en", "news"), (201, marked(), "en", None), (202, "short", "en", "news")]
    rows += [(i, marked(), None, "code") for i in range(300, 500)]
    kept = {r.doc_id: r.kept for r in judge(materialize(measure(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))).collect()}
    assert len(kept) == len(rows)
    assert {i for i, k in kept.items() if not k} == {200, 201, 202}


def test_source_with_much_junk(spark):
    """Junk does not lift the limit that is to catch it."""
    rng = np.random.default_rng(8)
    words = lambda end: " ".join(f"w{x}{end}" for x in rng.integers(0, 10**6, 80))
    rows = [(i, words("#%" if i % 10 < 3 else ""), "en", "forum") for i in range(200)]
    kept = {r.doc_id for r in judge(materialize(measure(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))).collect() if r.kept}
    assert kept == {i for i in range(200) if i % 10 >= 3}


def test_empty_table(spark):
    assert judge(measure(spark.createDataFrame([], "doc_id int, text string, lang string, source string"))).collect() == []
