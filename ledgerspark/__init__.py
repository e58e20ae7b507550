"""Personal-finance analytics as Spark DataFrame jobs.

Every job works on all account holders (``owner``) and all ticker symbols at
once: ledger summaries, health reports, price indicators, stock suggestions,
validation and merging of form submissions, an expense categorizer and
trend/seasonality forecasts.

Layout:

* ``sources``   - declared schemas, table loading, versioned publishing
* ``functions`` - column expressions (periods, month keys, text formats)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - named jobs of the form ``job(spark, root) -> DataFrame``
* ``streaming`` - Structured Streaming forms of the ingest and quote jobs
"""

__all__ = ["session"]
