"""emberstar: turn daily exports of coded incident records into a star schema and reports on Spark.

The library is a set of DataFrame-to-DataFrame operators (``emberstar.operators``), the column
expressions they are built from (``emberstar.functions``), readers and writers
(``emberstar.sources``), complete batch jobs (``emberstar.plans``) and Structured Streaming jobs
(``emberstar.streaming``).  Cleaning rules are data: a column profile and an ordered rule table
decide how each coded column is scrubbed and recoded.
"""

UNKNOWN = "U Undetermined"
"""The unknown member: stands for missing text in every cleaned string column."""

__all__ = ["UNKNOWN"]
