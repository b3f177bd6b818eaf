"""Ranked search, filter orders and chat formatting against plain restatements."""

import hashlib
import itertools
import json
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, strategies as st

from emberstar.llm import chat_format, jobs, ranked_search
from emberstar.llm.filter_orders import filter_orders

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def every_score(docs, questions, top):
    """Each question's ranking found by scoring every document."""
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    length, df = sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    asked = {}
    for item_id, text in set(questions):
        asked.setdefault(item_id, Counter()).update(terms(text))
    out = []
    for item_id, words in asked.items():
        scores = []
        for doc_id, c, n in held:
            m = 75 + 25 * n * len(held) // length
            score = sum(k * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) *
                        (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in words.items() if t in c)
            scores += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        out += [(item_id, r + 1, None if null else i, -s) for r, (s, null, i) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "naïve", "A1", "the", "THE", "The"]
    text = lambda n: " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(None, docs[7][1]), (5, None), (6, ""), (7, "?! ..."), (8, text(30_000))]
    questions = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(1, "more of it: w3"), (12, None), (13, "?"), (14, docs[7][1]), (14, docs[7][1]),
                                                                     (15, "nowhere"), (None, "w5 w6")]
    monkeypatch.setattr(ranked_search, "CHUNK_VALUES", 6_000)
    monkeypatch.setattr(ranked_search, "BLOCK", 8)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'own' AS length", "'own' AS terms")
    asked = spark.createDataFrame(questions, "item_id long, text string").selectExpr("*", "1 AS rank")
    expected = every_score(docs, questions, 20)
    assert sorted((tuple(r) for r in ranked_search.ranked_search(table, asked).collect()), key=str) == expected
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 100)
    assert sorted((tuple(r) for r in ranked_search.ranked_search(table, asked).collect()), key=str) == expected
    for a, b in ((table.limit(0), asked), (table, asked.limit(0))):
        assert ranked_search.ranked_search(a, b).collect() == []


def test_blocks_bound_their_documents():
    """A block that no document of it could save is passed over, without changing the result."""
    import numpy as np

    rng = np.random.default_rng(0)
    rows, held = np.nonzero(rng.random((400, 30)) < 0.3)
    values = rng.integers(1, 900_000, len(rows))
    question = ranked_search.Question(0, np.array([2, 5, 11]), np.array([3.0, 900.0, 20.0]))
    asked = ranked_search.asked_together([question], 30)
    chunk = ranked_search.Chunk(np.arange(400), rows, held, values, asked)
    scored = []
    chunk.values = type("Counted", (), {"__getitem__": lambda self, key, v=chunk.values: scored.append(len(v[key])) or v[key]})()
    scores, ids = chunk.search(question, (np.zeros(0, np.int64), np.zeros(0, np.int64)), 5)
    dense = np.zeros((400, 30))
    dense[rows, held] = values
    exact = (dense[:, question.terms] @ question.weights).astype(int)
    assert scores.tolist() == sorted(exact, reverse=True)[:5] and (exact[ids] == scores).all()
    assert sum(scored) < (exact > 0).sum()


def literal_orders(docs, labels):
    """Every order of the filters applied to the documents one after the other."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
                 "E": doc_id is not None and doc_id > first[text]}
        parts.setdefault(lang or "", []).append((doc_id, {f for f, failed in fails.items() if failed}))
    out = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return out


def test_filter_orders_equal_filtering_in_turn(spark):
    rng = random.Random(5)
    words = ["river", "Mill", "TOWN", "é", "50%", "sea", "#1"] + [f"word{i}" for i in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 5, 120, 130]))) for _ in range(60)]
    texts += [None, "", " \t\x0b\n", "\x1c\x85  ", " ".join(words[7:]), " ".join(words[7:120]), "x" * 40_000]
    docs = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in range(300)]
    docs += [(3, docs[3][1], "en"), docs[4], (None, docs[5][1], "fr"), (None, docs[5][1], "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)] + [(4, 1, 1), (9999, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "'own' AS part", "1 AS digest")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").selectExpr("*", "'own' AS good")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_orders(table, marks).collect()}
    assert got == literal_orders(docs, labels)
    assert filter_orders(table.limit(0), marks).collect() == []


CONTROL_PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "/", "s>", "INST]", "a", "\n", "é"]
said = st.lists(st.sampled_from(CONTROL_PARTS), max_size=8).map("".join)


@given(st.lists(st.tuples(said | st.just("assistant"), said), max_size=6))
def test_chats_read_back_as_they_were(turns):
    text, learned = chat_format.written(turns)
    assert chat_format.read_turns(text) == turns
    assert [chat_format.unescaped(text[s["start"] : s["end"]]) for s in learned] == [t for r, t in turns if r == "assistant"]
    assert text.count("<s>") == text.count("</s>") == len(turns)


def test_layouts_are_told_by_their_fields(spark):
    # Chat turns made up for the test.
    ask, answer = ("user", "Hi?"), ("assistant", "Yes </s>")
    cases = [
        ({"response": "Yes </s>", "prompt": "Hi?"}, [ask, answer]),
        ({"instruction": None, "input": "Hi?", "output": "Yes </s>"}, [("system", ""), ask, answer]),
        ({"messages": [{"role": "user", "content": "Hi?"}, {"content": "Yes </s>", "role": "assistant"}]}, [ask, answer]),
        ({"conversations": [{"from": "human", "value": "Hi?"}, {"from": "gpt", "value": "Yes </s>"}]}, [ask, answer]),
        ({"messages": [{"role": None, "content": 5}, {"role": "tool"}]}, [("", "5"), ("tool", "")]),
        ({"messages": []}, []),
        ({"messages": ["Hi?", {"role": "user", "content": "Hi?"}]}, None),
        ({"prompt": {"text": "Hi?"}, "response": ""}, None),
        ({"prompt": "\ud800", "response": "x" * 100_000}, [("user", "�"), ("assistant", "x" * 100_000)]),
        ("prompt", None), ([], None), (None, None),
    ]
    rows = [(i, json.dumps(r)) for i, (r, _) in enumerate(cases)] + [(100, None), (101, ""), (102, "{no json"), (103, "[" * 50_000)]
    records = spark.createDataFrame(rows, "conv_id long, record string").selectExpr("*", "'own' AS chat", "'own' AS said")
    expected = {i: t for i, (_, t) in enumerate(cases)} | {i: None for i in range(100, 104)}
    read = chat_format.with_chat(records).withColumn("back", chat_format.turns_of(*map(jobs.F.col, ("chat.formatted", "chat.learned"))))
    got = {r.conv_id: r.back and [tuple(t) for t in r.back.turns] for r in read.collect()}
    assert got == expected
    digests = {r.conv_id: r for r in jobs.format_chats(records).collect()}
    for i, turns in expected.items():
        r = digests[i]
        if turns is None:
            assert r.turns_sha256 is None and r.formatted_chars is None
            continue
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert digests[7].fingerprint is not None and digests[100].fingerprint is None
    assert jobs.format_chats(records.limit(0)).collect() == []


@pytest.mark.parametrize("job", [jobs.search_documents, jobs.compare_filter_orders])
def test_jobs_run_on_odd_tables(spark, sf_odd, job):
    assert job(spark, sf_odd).count() > 0
