"""Checks of the cleaning configuration against itself and against the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstar import UNKNOWN
from emberstar.functions.rules import EXACT, PREFIX, matching_rule, matching_rule_id
from emberstar.functions.text import scrub
from emberstar.operators.cleaning import cleaned_value
from emberstar.operators.profile import CleaningProfile, ColumnProfile


def shadowed_rules(rules: DataFrame) -> DataFrame:
    """Rules that can never fire because an earlier rule of the same column always wins.

    An earlier prefix rule shadows every later rule whose pattern starts with its pattern; an
    earlier exact rule shadows a later exact rule with the same pattern.  Instead of comparing all
    pairs of rules, each rule is expanded into its own pattern's prefixes (one row per length)
    and equi-joined to the prefix rules on (column, pattern).
    Columns: rule_id, column_name, rule_order, shadowed_by (the earliest shadowing rule's id).
    """
    later = rules.select(
        F.col("rule_id").alias("r_id"),
        F.col("column_name").alias("r_column"),
        F.col("rule_order").alias("r_order"),
        F.col("match_kind").alias("r_kind"),
        F.col("pattern").alias("r_pattern"),
    )
    earlier = rules.select(
        F.col("rule_id").alias("e_id"),
        F.col("column_name").alias("e_column"),
        F.col("rule_order").alias("e_order"),
        F.col("match_kind").alias("e_kind"),
        F.col("pattern").alias("e_pattern"),
    )
    prefixes = later.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.char_length("r_pattern"))).alias("_len"),
    ).select("*", F.substring("r_pattern", 1, F.col("_len")).alias("_prefix"))
    by_prefix = prefixes.join(
        earlier.where(F.col("e_kind") == PREFIX),
        (F.col("r_column") == F.col("e_column")) & (F.col("_prefix") == F.col("e_pattern")),
    )
    by_exact = later.where(F.col("r_kind") == EXACT).join(
        earlier.where(F.col("e_kind") == EXACT),
        (F.col("r_column") == F.col("e_column")) & (F.col("r_pattern") == F.col("e_pattern")),
    )
    cols = ["r_id", "r_column", "r_order", "e_id", "e_order"]
    candidates = by_prefix.select(*cols).unionByName(by_exact.select(*cols)).where(F.col("e_order") < F.col("r_order"))
    return candidates.groupBy("r_id", "r_column", "r_order").agg(
        F.min_by("e_id", F.struct("e_order", "e_id")).alias("shadowed_by")
    ).select(
        F.col("r_id").alias("rule_id"),
        F.col("r_column").alias("column_name"),
        F.col("r_order").alias("rule_order"),
        "shadowed_by",
    )


def _raw_values(raw: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Each distinct raw value of every profiled column, null included, with its rows, in one scan."""
    names = [c.column_name for c in profile.columns]
    return raw.select(*names).unpivot([], names, "column_name", "value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def _compared_value(value: Column, column: ColumnProfile) -> Column:
    """The form of a raw value that the column's rules are compared with."""
    value = scrub(value, column.scrub_before)
    return F.upper(value) if column.upper_case else value


def unmatched_values(raw: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Per profiled column, each distinct non-null value (after its scrub-before steps and case
    folding) that none of the column's rules matches, with the rows holding it.

    Raw values are counted first, in one scan, so scrubbing and rules run once for each distinct
    value instead of once for each row.
    """
    checked = []
    for c in profile.columns:
        value = _compared_value(F.col("value"), c)
        hit = matching_rule(value, profile.rules_for(c.column_name))
        result = F.struct(value.alias("value"), hit.isNull().alias("unmatched"))
        checked.append(F.when(F.col("column_name") == c.column_name, result))
    return (
        _raw_values(raw, profile)
        .where(F.col("value").isNotNull())
        .select("column_name", "rows", F.coalesce(*checked).alias("_checked"))
        .where("_checked.unmatched")
        .groupBy("column_name", F.col("_checked.value").alias("value"))
        .agg(F.sum("rows").alias("rows"))
    )


def recoded_values(raw: DataFrame, profile: CleaningProfile, sentinel: str = UNKNOWN) -> DataFrame:
    """What cleaning makes of each distinct raw value of every profiled column, and by which rule.

    Columns: column_name, value (unchanged, null included), cleaned, rule_id (the first matching rule,
    null if none), rows.
    """
    results = []
    for c in profile.columns:
        rules = profile.rules_for(c.column_name)
        cleaned = F.coalesce(cleaned_value(F.col("value"), c, rules), F.lit(sentinel))
        rule_id = matching_rule_id(_compared_value(F.col("value"), c), rules)
        result = F.struct(cleaned.alias("cleaned"), rule_id.alias("rule_id"))
        results.append(F.when(F.col("column_name") == c.column_name, result))
    audited = _raw_values(raw, profile).withColumn("_result", F.coalesce(*results))
    return audited.select("column_name", "value", "_result.cleaned", "_result.rule_id", "rows")


def _letters_and_digits(value: Column) -> Column:
    return F.regexp_replace(F.lower(value), r"[^\p{L}\p{Nd}]+", "")


PIECE_CHARS = range(2, 6)
"""Lengths of the pieces that a text of at least five characters is cut into, see :func:`_nearest`."""


def suggested_labels(unmatched: DataFrame, rules: DataFrame) -> DataFrame:
    """The nearest known text of its column for each unmatched value, as a proposal for its label.

    ``unmatched`` is the result of :func:`unmatched_values`.  Candidates are the rules' labels, the patterns
    of exact rules, standing for their labels, and unmatched values with more rows.  Texts are compared by
    their letters and digits, in lower case: ``distance`` counts single-character edits, of which there may
    be one for every five characters, and none in the digits of a value that has any.  Ties go to rules,
    then to the candidate with most rows, then to the smallest suggestion.  Values without a candidate have
    nulls.
    """
    labels = rules.select("column_name", _letters_and_digits(F.col("label")).alias("_near"), F.col("label").alias("suggestion"))
    patterns = rules.where(F.col("match_kind") == EXACT).select(
        "column_name", _letters_and_digits(F.col("pattern")).alias("_near"), F.col("label").alias("suggestion")
    )
    known = labels.unionByName(patterns).distinct().withColumns({"_own": F.lit(1), "_weight": F.lit(0).cast("bigint")})
    values = unmatched.withColumn("_text", _letters_and_digits(F.col("value")))
    others = values.select(
        "column_name", F.col("_text").alias("_near"), F.col("value").alias("suggestion"), F.lit(0).alias("_own"),
        F.col("rows").alias("_weight"),
    )
    found = _nearest(values, known.unionByName(others).where(F.col("_near") != ""))
    order = F.struct("distance", F.negative("_own"), F.negative("_weight"), "suggestion")
    best = found.groupBy("column_name", "value").agg(F.min(order).alias("_best"))
    return unmatched.join(best, ["column_name", "value"], "left").select(
        "column_name", "value", "rows", F.col("_best.suggestion").alias("suggestion"), F.col("_best.distance").alias("distance")
    )


def _nearest(values: DataFrame, candidates: DataFrame) -> DataFrame:
    """Values with every candidate within their distance, without comparing all pairs.

    A value that allows k edits is cut into k + 1 pieces, so any text within k edits holds one of the pieces
    unchanged, at most k places away.  Pieces are therefore joined to the candidates' substrings, and only
    pairs that share one are measured.
    """
    digits = lambda text: F.regexp_replace(text, r"[^\p{Nd}]+", "")
    length = F.char_length("_text")
    cut = values.where(length > 0).withColumns({"_digits": digits("_text"), "_edits": F.floor(length / 5).cast("int")})
    pieces = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("_edits"))).alias("_i")).withColumns({
        "_start": F.expr("int(_i * char_length(_text) div (_edits + 1))"),
        "_end": F.expr("int((_i + 1) * char_length(_text) div (_edits + 1))"),
    }).withColumn("_piece", F.expr("substr(_text, _start + 1, _end - _start)"))

    # A text below five characters allows no edits: it is one piece, which only an equal text holds.
    parts = F.expr("""concat(
        if(char_length(_near) < 5, array(struct(0 AS at, _near AS piece)), array()),
        flatten(transform(sequence(%d, %d), n -> if(char_length(_near) < n, array(), transform(
            sequence(0, char_length(_near) - n), i -> struct(i AS at, substr(_near, i + 1, n) AS piece)))))
    )""" % (PIECE_CHARS[0], PIECE_CHARS[-1]))
    own_digits = F.array_distinct(F.array(F.lit(""), digits("_near")))
    held = candidates.select("*", F.explode(own_digits).alias("_digits")).select("*", F.explode(parts).alias("_part")).select(
        "*", F.col("_part.piece").alias("_piece"), F.col("_part.at").alias("_at")
    )
    near = (
        (F.abs(F.col("_at") - F.col("_start")) <= F.col("_edits"))
        & (F.abs(F.char_length("_near") - F.char_length("_text")) <= F.col("_edits"))
        & ((F.col("_own") == 1) | (F.col("_weight") > F.col("rows")))
    )
    pairs = pieces.join(held, ["column_name", "_digits", "_piece"]).where(near).select(
        "column_name", "value", "_text", "_edits", "_near", "suggestion", "_own", "_weight"
    ).distinct()
    return pairs.withColumn("distance", F.expr("levenshtein(_text, _near, _edits)")).where(F.col("distance") >= 0)
