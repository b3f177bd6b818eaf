"""Exact histogram of document lengths in tokens, with sums that answer any context limit.

Documents are grouped by their encoded length, and running sums from the longest length down say how
many documents and tokens lie beyond each length.  Totals, quantiles and the tokens left after
truncation at a limit then take one row each.  The sums run inside blocks of :data:`BLOCK` lengths and
over the blocks' totals, so no task sees all lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from emberstar.llm.storing import stored

BLOCK = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row for each distinct length, null lengths left out.

    ``n_docs`` documents have exactly ``n_tokens`` tokens, ``docs_over`` and ``tokens_over`` count the
    longer documents, ``share_up_to`` is the share of documents no longer than this, and
    ``tokens_at_limit`` is what a context limit of ``n_tokens`` leaves of the ``tokens_total``.
    For a limit between two lengths, add its distance from the lower one times ``docs_over`` there.
    """
    counts = stored(
        lengths.groupBy(F.col(length).cast("long").alias("n_tokens"))
        # A filter on the length itself would be pushed down and encode every text a second time.
        .agg(F.count(length).alias("n_docs")).where("n_docs > 0")
        .withColumn("block", F.expr(f"n_tokens div {BLOCK}")), "token-lengths")
    longest_first = Window.orderBy(F.desc("block"))
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.expr("n_docs * n_tokens")).alias("tokens"))
    blocks = blocks.select(
        "block", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(whole).alias("docs_total"), F.sum("tokens").over(whole).alias("tokens_total"))
    over = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.join(blocks, "block")
        .withColumn("docs_over", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(over), F.lit(0)))
        .withColumn("tokens_over", F.col("tokens_above") + F.coalesce(F.sum(F.expr("n_docs * n_tokens")).over(over), F.lit(0)))
        .select("n_tokens", "n_docs", "docs_over", "tokens_over",
                (1 - F.col("docs_over") / F.col("docs_total")).alias("share_up_to"), "tokens_total",
                F.expr("tokens_total - tokens_over + n_tokens * docs_over").alias("tokens_at_limit"))
    )
