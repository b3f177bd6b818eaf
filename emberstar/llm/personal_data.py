"""Personal data in texts: patterns propose, check digits confirm, nearby words settle the rest.

E-mail and IP addresses, payment cards and international phone numbers are reported whenever their
pattern and validator agree.  Bank accounts (IBAN, confirmed by their mod-97 check), social security
numbers and national phone numbers start from a score of their own, which words just ahead of them or behind
them raise or lower, and are reported from :data:`ACCEPTED` on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emberstar.llm.spans import find, in_order, run_start

#: Kinds that pattern and validator alone decide, in the order of spans with the same start.
CERTAIN = ["email", "ip", "card", "phone"]
#: Kinds that need their score.
SCORED = ["iban", "ssn", "local_phone"]
ACCEPTED = 0.5

PATTERNS = {
    "email": run_start("[A-Za-z0-9._%+-]") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": run_start("[0-9]") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+)-]|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-])",
}
#: Score of a valid match without any context.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.7, "ssn": 0.3, "local_phone": 0.3}
#: Words around a match that speak for its kind: they add 0.3.
FOR = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": "ip|address|host|adresse",
    "card": "card|visa|mastercard|amex|karte|tarjeta|carte",
    "phone": "phone|tel|call|fax|mobile|telefon|tel[eé]fono|t[eé]l[eé]phone",
    "iban": "iban|account|bank|konto|cuenta|compte",
    "ssn": "ssn|social security|tax",
    "local_phone": "phone|tel|call|fax|mobile|telefon|tel[eé]fono|t[eé]l[eé]phone",
}
#: Words that speak against personal data: they take 0.3.
AGAINST = "version|isbn|issn|order|invoice|serial|example"


def mod_97(value: Column) -> Column:
    """An IBAN's remainder: its first four characters go last, and letters count from 10."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.left(compact, F.lit(4))), "")
    return F.aggregate(chars, F.lit(0), lambda rest, c: F.when(
        F.ascii(c) >= 65, (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97))


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)(?:\.|\z)){4}\z")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod_97(value) == 1
    return F.lit(True)


def score(kind: str, around: Column) -> Column:
    """The kind's prior, adjusted by the words just ahead and behind."""

    def hint(words: str) -> Column:
        return around.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    return F.least(F.lit(1.0), F.lit(PRIOR[kind]) + 0.3 * hint(FOR[kind]) - 0.3 * hint(AGAINST))


def personal_data(docs: DataFrame, text: str = "text", name: str = "personal") -> DataFrame:
    """``docs`` with an array of spans ``(start, end, kind, value, before, after, score)`` sorted by start.

    A null text counts as empty; every row keeps its own result, repeated or not.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def scored(kind: str) -> Column:
        spans = F.filter(find(whole, kind, PATTERNS[kind]), lambda s: valid(kind, s["value"]))
        spans = F.transform(spans, lambda s: s.withField("score", score(kind, F.concat_ws("\n", s["before"], s["after"]))))
        return spans if kind in CERTAIN else F.filter(spans, lambda s: s["score"] >= ACCEPTED)

    kinds = CERTAIN + SCORED
    return docs.withColumn(name, in_order(F.concat(*map(scored, kinds)), kinds))
