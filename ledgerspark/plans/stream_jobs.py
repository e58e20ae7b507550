"""Streaming jobs over the submission logs and the quote feed.

Each job streams a stored log with ``availableNow`` (drain what is there,
then stop), keeps its checkpoint under the shared work folder keyed by the
data set, and returns its result table.  Running a job again resumes from
its checkpoint: already processed files are not read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import market as M
from ledgerspark.plans.categorizer_jobs import saved_model
from ledgerspark.plans.params import AS_OF, ENTRY_LIMIT
from ledgerspark.session import work_root
from ledgerspark.sources.tables import load, load_or_empty, read_companies, table_path
from ledgerspark.streaming import expenses as SE
from ledgerspark.streaming import form_posts as SF
from ledgerspark.streaming import quotes as SQ
from ledgerspark.streaming.sources import read_stream


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/ledgerspark/streams/{job}/{key}"


def expense_stream_ingest(spark: SparkSession, root: str, source: str | None = None,
                          max_files: int | None = None, limit=ENTRY_LIMIT) -> DataFrame:
    """Ingest expense adds from the entry log as a stream (see ``streaming.expenses``)."""
    source = source or table_path(root, "expense_entries")
    out = stream_root(spark, "expense_ingest", source)
    return SE.ingest_expenses(spark, read_stream(spark, "expense_entries", source, max_files),
                              load(spark, root, "income"), load(spark, root, "expenses"), saved_model(spark, root),
                              table_path(root, "expenses"), out, f"{out}/_checkpoint", limit)


def daily_spend_cap_alerts(spark: SparkSession, root: str, cap="1000.00", source: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Alerts for (owner, expense date) whose accepted spending exceeds ``cap``."""
    source = source or table_path(root, "expense_entries")
    out = stream_root(spark, f"spend_cap_{cap}", source)
    return SE.cap_alerts(spark, read_stream(spark, "expense_entries", source, max_files),
                         load(spark, root, "income"), out, f"{out}/_checkpoint", cap)


def live_quote_refresh(spark: SparkSession, root: str, source: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Latest quote per symbol, kept current from the bar feed."""
    source = source or table_path(root, "price_bars")
    out = stream_root(spark, "live_quotes", source)
    return SQ.refresh_quotes(spark, read_stream(spark, "price_bars", source, max_files), out, f"{out}/_checkpoint")


def form_post_tables(spark: SparkSession, root: str, source: str | None = None,
                     max_files: int | None = None, as_of=AS_OF) -> dict[str, DataFrame]:
    """Apply the form-post log as a stream; returns the holders' final tables."""
    source = source or table_path(root, "form_posts")
    out = stream_root(spark, "form_posts", source)
    initial = {name: load_or_empty(spark, root, name) for name in ["users", "income", "sources", "goals", "stock_purchases"]}
    stored_expenses = load(spark, root, "expenses")
    companies = read_companies(spark, table_path(root, "companies"))
    quotes = M.company_quotes(companies, M.latest_close(M.daily_bars(load(spark, root, "price_bars")), as_of))
    return SF.apply_stream(spark, read_stream(spark, "form_posts", source, max_files), initial, stored_expenses,
                           quotes, out, f"{out}/_checkpoint")


def form_post_stream_apply(spark: SparkSession, root: str, source: str | None = None,
                           max_files: int | None = None, as_of=AS_OF) -> DataFrame:
    """Apply the form-post log as a stream; returns the row count of each final table."""
    counts = None
    for name, df in form_post_tables(spark, root, source, max_files, as_of).items():
        if name == "spent":
            continue
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
