"""Language identification in two steps: the family first, then the language within it.

Texts are described by hashed letter trigrams.  One logistic regression chooses the family, however many
there are.  Linear support vector machines, one for each pair of its languages, choose within it, so
closely related languages are told apart by machines that never saw the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, functions as F

from emberstar.llm.storing import stored

#: Labelled texts to learn from, for each language at most.
SAMPLE = 400
#: A language with at least one in so many labelled rows is thinned out before the sample is taken.
FREQUENT = 500
#: Hashed trigram features.
FEATURES = 2048
#: Answer for texts without a letter.
UNKNOWN = "und"
#: Answer for other texts where no language could be learned.
UNLEARNED = "mis"
#: Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indo-aryan": "as bn gu hi mr ne or pa sa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: ASCII bytes that are no letters become spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
HAS_LETTER = regex.compile(r"\p{L}").search


def trigrams(text: str) -> np.ndarray:
    """Square roots of the trigrams' shares, by hash."""
    b = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(FEATURES, np.float32)
    code = b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]
    code = code[(b[:-2] != 32) | (b[1:-1] != 32)]
    counts = np.bincount(code * np.uint32(2654435761) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


class Choice(NamedTuple):
    """Machines that choose among ``names``: weights and bias for each pair of them."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def pick(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen name's position for each row, and its mean chance against the others."""
        chance = np.zeros((len(features), len(self.names)))
        if not self.pairs:
            return np.zeros(len(features), int), np.ones(len(features))
        wins = 1 / (1 + np.exp(-2 * (features @ self.weights + self.bias)))
        for k, (a, b) in enumerate(self.pairs):
            chance[:, a] += wins[:, k]
            chance[:, b] += 1 - wins[:, k]
        best = chance.argmax(axis=1)
        return best, chance[np.arange(len(features)), best] / (len(self.names) - 1)


class Families(NamedTuple):
    """A regression that chooses among ``names``: weights and bias for each of them."""

    names: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def pick(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen name's position for each row, and its chance."""
        odds = features @ self.weights + self.bias
        chance = np.exp(odds - odds.max(axis=1, keepdims=True))
        return chance.argmax(axis=1), chance.max(axis=1) / chance.sum(axis=1)


class Model(NamedTuple):
    families: Families
    languages: dict[str, Choice]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        rows = [i for i, t in enumerate(texts) if t and HAS_LETTER(t)]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.families.names:
            return [UNLEARNED if t and HAS_LETTER(t) else UNKNOWN for t in texts], scores
        if not rows:
            return names, scores
        features = np.array([trigrams(texts[i]) for i in rows])
        family, sure = self.families.pick(features)
        for f, name in enumerate(self.families.names):
            at = np.flatnonzero(family == f)
            language, among = self.languages[name].pick(features[at])
            for i, k, s in zip(at.tolist(), language.tolist(), (sure[at] * among).tolist(), strict=True):
                names[rows[i]], scores[rows[i]] = self.languages[name].names[k], s
        return names, scores


def pairwise(sample: DataFrame, names: list[str]) -> Choice:
    """Fit one machine for each pair of the languages ``names``."""
    pairs = list(combinations(range(len(names)), 2))
    fits = [
        LinearSVC(maxIter=15, regParam=1e-4, standardization=False).fit(
            sample.where(F.col("lang").isin(names[a], names[b]))
            .select("features", (F.col("lang") == names[a]).cast("double").alias("label")))
        for a, b in pairs
    ]
    weights = np.array([f.coefficients.toArray() for f in fits]).reshape(len(fits), FEATURES).T
    return Choice(names, pairs, weights, np.array([f.intercept for f in fits]))


def regression(sample: DataFrame, names: list[str]) -> Families:
    """Fit one regression for all families in ``sample``."""
    if len(names) < 2:
        return Families(names, np.zeros((FEATURES, len(names))), np.zeros(len(names)))
    label = (F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1).cast("double").alias("label")
    fit = LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial", standardization=False).fit(
        sample.select("features", label))
    return Families(names, fit.coefficientMatrix.toArray().T, fit.interceptVector.toArray())


def sample_of(labelled: DataFrame, size: int) -> DataFrame:
    """At most ``size`` different texts of each ``lang``, chosen by their hash.

    A first pass thins out frequent languages where they are read, so few texts are shuffled.  Frequent are
    those with at least one in FREQUENT rows, so no more than that many are broadcast.
    """
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    chance = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("hash").alias("n_texts"))
    rows = counts.withColumn("all", F.sum("n").over(Window.partitionBy()))
    frequent = F.broadcast(rows.where(F.col("n") * FREQUENT >= F.col("all")).select("lang", "n_texts"))
    return (
        labelled.join(frequent, "lang", "left").where(chance * F.coalesce("n_texts", F.lit(0)) < 1.5 * size)
        .groupBy("lang", "hash").agg(F.first("text").alias("text"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
        .where(F.col("place") <= size).select("lang", "text")
    )


def learn(labelled: DataFrame, size: int = SAMPLE) -> Model:
    """Learn from ``labelled (text, lang)``; rows without either are left out."""

    @F.pandas_udf("array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([trigrams(t) for t in texts])

    rows = sample_of(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), size)
    rows = stored(rows.select("lang", features("text").alias("values")), "language-sample")
    found = sorted(r[0] for r in rows.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for code in found:
        members.setdefault(FAMILY_OF.get(code, code), []).append(code)
    family = F.coalesce(*(F.when(F.col("lang").isin(codes), name) for name, codes in members.items()), F.lit(""))
    sample = rows.select("lang", family.alias("family"), array_to_vector("values").alias("features")).coalesce(4).cache()
    model = Model(regression(sample, list(members)), {name: pairwise(sample, codes) for name, codes in members.items()})
    sample.unpersist()
    return model


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter get :data:`UNKNOWN` and 0.  Where nothing could be learned,
    the others get :data:`UNLEARNED` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(texts.iloc[i : i + 500].tolist()) for i in range(0, len(texts), 500)]
            yield pd.DataFrame({"lang": [x for names, _ in parts for x in names],
                                "score": [x for _, scores in parts for x in scores]})

    return (docs.withColumn("_language", predicted(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))
