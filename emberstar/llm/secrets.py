"""Credentials in texts, with weak candidates reported only next to the parts that complete them.

Assigned secrets, cloud access ids and long hexadecimal strings are reported as they are.  A bare
40-character key or a user name says little alone: a key is reported only within :data:`SCOPE` of an
access id, a user name or an endpoint, and a user name only within it of a key or assigned secret.
Both directions of that interval join are one sweep over a document's parts in order of position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emberstar.llm.spans import find, in_order, let, masked, run_start, running
from emberstar.llm.storing import packed

#: Kinds that are reported wherever they stand, in the order of spans with the same start.
CERTAIN = ["assign", "access", "hex"]
#: Kinds that need a complementary part nearby.
LINKED = ["key", "user"]
#: Code points between two parts of one credential, at most.
SCOPE = 200
MASK = "[secret]"

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]++",
    "hex": run_start("[0-9a-f]") + r"[0-9a-f]{32,}+",
    "key": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "user": r"""(?<![A-Za-z])(?i:user(?:name)?|login|client_?id|account)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9._@-]{3,}+""",
    "endpoint": r"(?<![A-Za-z])(?:https?|ftp|s3|jdbc:[a-z]++|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9]",
}
#: Each kind's part in a credential.
ROLES = {"assign": "secret", "hex": "", "access": "id", "key": "secret", "user": "id", "endpoint": "place"}
#: The parts that complete a weak candidate.
COMPLETED_BY = {"key": ["id", "place"], "user": ["secret"]}


def valid(kind: str, value: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(value, r"""^[A-Za-z_]++["']?\x20*+[:=]\x20*+["']?(.*)""", 1)) >= 8
    if kind == "access":
        return F.length(value) >= 16
    if kind == "key":
        return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    return F.lit(True)


def swept(parts: Column) -> Column:
    """Mark each weak part that starts within SCOPE of the end of an earlier part completing it."""
    far = -(1 << 30)

    def last_end(parts: Column, role: str) -> Column:
        kinds = [k for k, r in ROLES.items() if r == role]
        return running(parts, far, lambda end, p: F.when(p["kind"].isin(kinds), F.greatest(end, p["end"])).otherwise(end))

    def marked(parts: Column, ends: Column) -> Column:
        def mark(p: Column, i: Column) -> Column:
            near = F.lit(False)
            for weak, needs in COMPLETED_BY.items():
                last = F.greatest(*(F.coalesce(F.get(ends[r], i - 1), F.lit(far)) for r in needs), F.lit(far))
                near = near | ((p["kind"] == weak) & (p["start"] - last <= SCOPE))
            return p.withField("linked", p["linked"] | near)

        return F.transform(parts, mark)

    return let(F.array_sort(parts), lambda parts: let(
        F.struct(*(last_end(parts, r).alias(r) for r in ("id", "secret", "place"))), lambda ends: marked(parts, ends)))


def mirrored(parts: Column) -> Column:
    return F.transform(parts, lambda p: F.struct(
        (-p["end"]).alias("start"), (-p["start"]).alias("end"), p["kind"].alias("kind"), p["value"].alias("value"),
        p["linked"].alias("linked")))


def reported(parts: Column) -> Column:
    """The certain parts, and the weak ones that a part before or after them completes."""
    plain = F.transform(parts, lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), p["kind"].alias("kind"), p["value"].alias("value"),
        F.lit(False).alias("linked")))
    both = mirrored(swept(mirrored(swept(plain))))
    weak = F.exists(parts, lambda p: p["kind"].isin(LINKED))
    kept = F.filter(F.when(weak, both).otherwise(plain), lambda p: p["kind"].isin(CERTAIN) | p["linked"])
    return in_order(F.transform(kept, lambda p: p.dropFields("linked")), CERTAIN + LINKED)


def secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of spans ``(start, end, kind, value)`` sorted by start.

    A null text counts as empty; every row keeps its own result, repeated or not.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = [*CERTAIN, *LINKED, "endpoint"]

    def of(kind: str) -> Column:
        return F.filter(find(whole, kind, PATTERNS[kind]), lambda s: valid(kind, s["value"]))

    found = in_order(F.concat(*map(of, kinds)), kinds)
    return docs.withColumn("_secret_parts", found).withColumn(name, reported(F.col("_secret_parts"))).drop("_secret_parts")


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported secret in ``text`` replaced by :data:`MASK`, and ``n_chars`` to match."""
    found = secrets(packed(docs)).withColumn("text", masked(F.col("text"), F.col("secrets"), MASK))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
