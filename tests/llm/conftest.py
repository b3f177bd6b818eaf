"""Documents made up for the tests: nulls, empty and very long texts, repeats and clashing columns."""

import pytest

WORDS = "the river runs past old mills and quiet towns before it meets the grey northern sea each spring".split()


def prose(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i // 3 * seed) % len(WORDS)] + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, prose(i, 30 + i), "en" if i % 2 else "fr", f"s{i % 2}") for i in range(20)]
    rows += [(3, prose(3, 33), "en", "s1"), (3, "another text under the same id, long enough to count as one", "en", None)]
    rows += [(30, None, None, None), (31, "", "en", "s1"), (32, " \n\t ", None, "s0"), (None, prose(5, 35), "en", "s1"),
             (None, None, "fr", None), (33, "123 !!", "en", "s0"), (34, "x" * 50_000 + " " + prose(99, 5_000), "en", "s1"),
             (35, "É\U0001f600 d’été\r\nligne deux", "fr", "s0")]
    # Columns named like those that the operators add.
    schema = "doc_id long, text string, lang string, source string"
    names = ["text_key", "bits", "row", "removed", "secrets", "lang_pred", "score", "component_id", "n_words"]
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", *(f"'own' AS {n}" for n in names))
