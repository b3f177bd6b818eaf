"""Texts, pages and tables that once cost far more time than their size."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberstar.llm import language, main_text, outliers, personal_data, secrets
from emberstar.llm.spans import joined, masked


@pytest.mark.parametrize("page", [
    "<x" * 500_000, "cout<<x<<y;\n" * 80_000, "<a b=\"<a b='" * 80_000 + ">", '<a ">" ' * 140_000 + '"', "<svg>" * 200_000,
    "<div>" * 40_000 + "</section></b>" * 40_000])
def test_pages_of_a_megabyte_are_parsed_within_seconds(page):
    start = time.monotonic()
    main_text.nodes_of(page)
    assert time.monotonic() - start < 10


def test_spans_of_many_blocks_are_joined_and_masked(spark):
    rng = random.Random(2)
    rows = []
    for i, n in enumerate((0, 1, 63, 64, 65, 700, 5_000)):
        text = "".join(rng.choices("abcdé\U0001f600", k=4 * n + 3))
        spans = sorted((a, min(len(text), a + rng.randint(1, 6))) for a in (rng.randrange(len(text)) for _ in range(n)))
        rows.append((i, text, spans))
    df = spark.createDataFrame(rows, "i int, text string, spans array<struct<start:int,end:int>>")
    for r in df.select("*", joined(F.col("spans")).alias("joined"), masked(F.col("text"), F.col("spans"), "#").alias("masked")).collect():
        stretches, out, at = [], [], 0
        for a, b in r.spans:
            if stretches and a < stretches[-1][1]:
                stretches[-1][1] = max(stretches[-1][1], b)
            else:
                stretches.append([a, b])
        for a, b in stretches:
            out += [r.text[at:a], "#"]
            at = b
        assert [list(s) for s in r.joined] == stretches
        assert r.masked == "".join(out) + r.text[at:]


def test_texts_with_many_matches(spark):
    # Made-up addresses and credentials.
    n = 3_000
    texts = [(1, " ".join(f"user{i}@example.org" for i in range(n))), (2, " ".join(f"token=abcdefgh{i} user=me{i}" for i in range(n)))]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.personal for r in personal_data.personal_data(df).collect()}
    assert [s.value for s in found[1]] == texts[0][1].split()
    assert all(texts[0][1][s.start : s.end] == s.value for s in found[1])
    found = {r.doc_id: r.secrets for r in secrets.secrets(df).collect()}
    assert [s.value for s in found[2]] == texts[1][1].split()
    left = {r.doc_id: r.text for r in secrets.without_secrets(df).collect()}
    assert left[2] == " ".join([secrets.MASK] * 2 * n)


def test_many_languages_are_learned(spark):
    """A hundred made-up languages, each with letters of its own."""
    rng = random.Random(4)
    words = {f"q{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)] for i in range(100)}
    text = lambda code: " ".join(rng.choices(words[code], k=30))
    rows = [(text(code), code) for code in words for _ in range(8)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    names, scores = model.predict([text(code) for code in words])
    assert sum(a == b for a, b in zip(names, words)) >= 95 and all(0 <= s <= 1 for s in scores)


def vectors(rng, n):
    return rng.multivariate_normal([1.5, 0.5, 0.6, 0.4], np.diag([0.5, 0.4, 0.6, 0.5]) ** 2, n)


def test_estimates_fit_normal_data(spark):
    """The centre and covariance of normal data come out whole, and few of its documents are far off."""
    data = vectors(np.random.default_rng(1), 8_000)
    df = spark.createDataFrame([("en", None, *map(float, v)) for v in data], "lang string, source string, " + ", ".join(f"{x} double" for x in outliers.NAMES))
    row = outliers.estimates(df).collect()[0]
    size = len(outliers.NAMES)
    covariance = [[row[f"c_{max(i, j)}_{min(i, j)}"] for j in range(size)] for i in range(size)]
    assert np.allclose([row[f"m_{i}"] for i in range(size)], data.mean(axis=0), atol=0.05)
    assert np.allclose(covariance, np.cov(data.T), atol=0.03)
    far = outliers.with_group(df).select(outliers.distance().alias("far"))
    assert far.where(F.col("far") > outliers.CUTOFF).count() <= 5


def test_a_fifth_of_far_documents_does_not_move_the_estimate(spark):
    """Related statistics beside a tight cluster of odd documents: only these are rejected."""
    rng = np.random.default_rng(3)
    mix = np.array([[0.5, 0, 0, 0], [0.3, 0.3, 0, 0], [0, 0.2, 0.5, 0], [0.2, 0, 0.2, 0.4]])
    good = rng.normal(size=(2_000, 4)) @ mix.T
    odd = rng.normal(size=(500, 4)) * 0.05 + [4, -4, 4, -4]
    df = spark.createDataFrame([("en", "s", *map(float, v)) for v in (*good, *odd)],
                               "lang string, source string, " + ", ".join(f"{x} double" for x in outliers.NAMES))
    far = [r.far > outliers.CUTOFF for r in outliers.with_group(df).select(outliers.NAMES[0], outliers.distance().alias("far")).collect()
           if r[0] > 3]
    assert len(far) >= 500 and all(far)
    assert outliers.with_group(df).where(outliers.distance() > outliers.CUTOFF).count() <= 503


def test_each_statistic_can_reject_alone():
    most = {"symbols": 1.0, "dup_lines": 1.0, "repeats": 0.2}
    for name, share in most.items():
        assert share / outliers.VECTOR[name][1] ** 2 > outliers.CUTOFF
