"""Price bars, indicators, quotes and stock suggestions.

``price_bars`` arrive as a quote feed delivers them: UTC instants of local
midnight, duplicates, revisions and NaN closes.  ``daily_bars`` turns them
into one bar per symbol and exchange-local date; every other function works
on its output.  Indicator windows are partitioned by symbol and ordered by
date, so each symbol's history (a few hundred bars a year) is one window
partition, and all indicators of ``symbol_analysis`` share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import local_date
from ledgerspark.operators.ranking import levels_below


def _no_nan(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


PRICES = ("open", "high", "low", "close", "volume")


def daily_bars(price_bars: DataFrame, start=None, end=None, fields: tuple[str, ...] = PRICES) -> DataFrame:
    """One bar per symbol and exchange-local date, the latest fetch winning.

    ``start`` and ``end`` limit the scan to bars that can fall into those
    dates: local midnight is less than a day away from that of UTC, so the
    range is a day wider on each side.  ``fields`` are the columns to read.

    NaN prices become NULL; a close of 0 stays 0.  Rows without symbol or
    bar time are dropped.  Columns: symbol, date, open, high, low, close,
    volume, fetched_at.
    """
    if start is not None:
        price_bars = price_bars.where(F.col("bar_time") >= F.date_sub(F.lit(start).cast("date"), 1).cast("timestamp"))
    if end is not None:
        price_bars = price_bars.where(F.col("bar_time") < F.date_add(F.lit(end).cast("date"), 2).cast("timestamp"))
    rows = (price_bars.where(F.col("symbol").isNotNull() & F.col("bar_time").isNotNull())
            .select("symbol", local_date(F.col("bar_time"), F.col("exchange_zone")).alias("date"),
                    "bar_time", "fetched_at", *[F.col(c) if c == "volume" else _no_nan(c) for c in fields]))
    # Clustering by symbol once serves the dedupe here and every per-symbol
    # window or aggregate after it; a symbol's bars are a few hundred a year.
    latest = rows.repartition("symbol").groupBy("symbol", "date").agg(F.max_by(
        F.struct(*fields, "fetched_at"),
        F.struct("fetched_at", "bar_time")).alias("b"))
    return latest.select("symbol", "date", *[f"b.{c}" for c in fields], "b.fetched_at")


def closes(bars: DataFrame, start, end, symbols: list[str] | None = None) -> DataFrame:
    """``symbol, date, close`` of daily bars dated in [start, end]."""
    out = bars.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out.select("symbol", "date", "close")


def latest_close(bars: DataFrame, as_of) -> DataFrame:
    """Close of each symbol's last bar on or before ``as_of`` (NULL or 0 kept)."""
    return (bars.where(F.col("date") <= F.lit(as_of).cast("date"))
            .groupBy("symbol")
            .agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("close")))


def company_quotes(companies: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each company row with a symbol and its symbol's latest close or NULL.

    The quote table has one row per symbol; adaptive execution broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    listed = companies.where(F.col("symbol").isNotNull())
    return (listed.join(quotes.select("symbol", F.col("close").alias("price")), "symbol", "left")
            .select("position", "symbol", "company_name", "price"))


def resolve_symbols(companies: DataFrame) -> DataFrame:
    """Company name to symbol, the first row in list order winning."""
    return (companies.where(F.col("company_name").isNotNull())
            .groupBy("company_name")
            .agg(F.min_by(F.struct("position", "symbol"), "position").alias("f"))
            .select("company_name", "f.position", "f.symbol"))


def _by_date():
    return Window.partitionBy("symbol").orderBy("date")


def with_returns(closes_df: DataFrame) -> DataFrame:
    """Adds ``return_pct`` from closes carried forward over NULLs."""
    filled = F.last("close", ignorenulls=True).over(_by_date().rowsBetween(Window.unboundedPreceding, 0))
    prev = F.lag("_filled").over(_by_date())
    return (closes_df.withColumn("_filled", filled)
            .withColumn("return_pct", (F.try_divide(F.col("_filled"), prev) - 1) * 100)
            .drop("_filled"))


def with_bollinger(closes_df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Adds ``middle``, ``upper``, ``lower``: an n-bar mean and k sample deviations.

    NULL unless the frame holds n bars, none with a NULL close.
    """
    frame = _by_date().rowsBetween(-(n - 1), 0)
    full = (F.count(F.lit(1)).over(frame) == n) & (F.count("close").over(frame) == n)
    mean = F.avg("close").over(frame)
    sd = F.stddev_samp("close").over(frame)
    return (closes_df.withColumn("middle", F.when(full, mean))
            .withColumn("_sd", F.when(full, sd))
            .withColumn("upper", F.col("middle") + k * F.col("_sd"))
            .withColumn("lower", F.col("middle") - k * F.col("_sd"))
            .drop("_sd"))


def support_levels(closes_df: DataFrame) -> DataFrame:
    """Lowest non-NULL close per symbol (NULL when all closes are NULL)."""
    return closes_df.groupBy("symbol").agg(F.min("close").alias("support"))


def _line(y: Column, x: Column) -> tuple[Column, Column, Column]:
    """(slope, intercept, count) aggregates of an OLS line; flat for one point."""
    n = F.count(y)
    slope = F.when(n == 1, F.lit(0.0)).otherwise(F.regr_slope(y, x))
    intercept = F.when(n == 1, F.avg(y)).otherwise(F.regr_intercept(y, x))
    return slope, intercept, n


def trend_lines(closes_df: DataFrame, horizon: int = 30) -> DataFrame:
    """OLS line of close on bar number with fitted values and ``horizon`` more numbers."""
    observed = closes_df.where(F.col("close").isNotNull()).withColumn(
        "idx", (F.row_number().over(_by_date()) - 1).cast("bigint"))
    slope, intercept, n = _line(F.col("close"), F.col("idx").cast("double"))
    fit = observed.groupBy("symbol").agg(slope.alias("b"), intercept.alias("a"), n.alias("m"))
    extra = fit.select("symbol", F.explode(F.sequence(F.col("m"), F.col("m") + horizon - 1)).alias("idx"),
                       F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("close"))
    rows = observed.select("symbol", "idx", "date", "close").unionByName(extra)
    return (rows.join(fit, "symbol")
            .select("symbol", "idx", "date", "close", (F.col("a") + F.col("b") * F.col("idx")).alias("fitted")))


def symbol_analysis(closes_df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Close, return, Bollinger bands, support and fitted trend per bar.

    Every indicator is a window over the same (symbol, date) ordering, so
    the plan has one exchange and one sort.
    """
    whole = Window.partitionBy("symbol")
    running = _by_date().rowsBetween(Window.unboundedPreceding, 0)
    df = with_bollinger(with_returns(closes_df), n, k)
    df = df.withColumn("support", F.min("close").over(whole))
    df = df.withColumn("_idx", F.when(F.col("close").isNotNull(),
                                      (F.count("close").over(running) - 1).cast("double")))
    m = F.count("close").over(whole)
    b = F.when(m == 1, F.lit(0.0)).otherwise(F.regr_slope("close", "_idx").over(whole))
    a = F.when(m == 1, F.avg("close").over(whole)).otherwise(F.regr_intercept("close", "_idx").over(whole))
    df = df.withColumn("fitted", F.when(F.col("close").isNotNull(), a + b * F.col("_idx")))
    return df.select("symbol", "date", "close", "return_pct", "middle", "upper", "lower", "support", "fitted")


def usable_quotes(company_quotes_df: DataFrame) -> DataFrame:
    """Company rows whose price is present and non-zero."""
    return company_quotes_df.where(F.col("price").isNotNull() & (F.col("price") != 0))


def _band(price: Column) -> Column:
    """Power-of-two price band, used as an equi-join key for 'price <= x'."""
    return F.floor(F.log2(price)).cast("int")


# Band of quotes that are not positive: every owner with savings can afford them.
_NON_POSITIVE_BAND = -100000


def affordable_pairs(balances_df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every (owner, company row) with remaining > 0 and 0 != price <= remaining.

    Instead of a nested-loop join, each owner is expanded to the price bands
    at or below its remaining savings and equi-joined with the quotes on the
    band; only the band holding ``remaining`` needs the final comparison.
    Bands are powers of two, so an owner expands to a few dozen rows at most.
    """
    owners = balances_df.where(F.col("remaining") > 0).select("owner", "remaining")
    q = usable_quotes(quotes)
    q_band = F.when(F.col("price") > 0, _band(F.col("price"))).otherwise(F.lit(_NON_POSITIVE_BAND))
    banded = q.select("position", "symbol", "price", q_band.alias("band"))
    low_band = banded.where(F.col("price") > 0).select(F.min("band")).scalar()
    top = _band(F.col("remaining").cast("double"))
    expanded = owners.select("owner", "remaining", F.explode(F.array_union(
        F.array(F.lit(_NON_POSITIVE_BAND)), F.sequence(F.least(low_band, top), top))).alias("band"))
    pairs = expanded.join(banded, "band").where(F.col("price") <= F.col("remaining"))
    return pairs.select("owner", "position", "symbol", "price", "remaining")


def affordable_counts(balances_df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per owner with savings, how many listed companies they can afford a share of, and the next price out of reach."""
    owners = balances_df.where(F.col("remaining") > 0).select("owner", "remaining", F.col("remaining").cast("double").alias("_savings"))
    ranked = levels_below(owners, "_savings", usable_quotes(quotes), "price", "affordable", "next_price")
    return ranked.select("owner", "remaining", "affordable", "next_price")


def lot_performance(lots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Cost, value and gain of every lot: sold lots at their selling price, all others at their symbol's quote.

    ``quotes`` has one row per symbol with its latest ``close``.  A missing
    figure makes what depends on it NULL.
    """
    j = lots.join(quotes.select(F.col("symbol").alias("_symbol"), "close"), F.col("stock_symbol") == F.col("_symbol"), "left")
    priced = j.select("id", "owner", "stock_symbol", "quantity", F.when(F.col("sold"), F.col("sell_price")).otherwise(F.col("close")).alias("price"),
                      (F.col("quantity") * F.col("purchase_price")).alias("cost"))
    valued = priced.withColumn("value", F.col("quantity") * F.col("price")).withColumn("gain", F.col("value") - F.col("cost"))
    return valued.withColumn("gain_pct", F.when(F.col("cost") != 0, F.col("gain") / F.col("cost") * 100))


def cheapest(quotes: DataFrame, k: int = 5) -> Column:
    """The k cheapest usable quotes (ties by position) as one sorted array.

    A scalar subquery over a top-k: its size is bounded by ``k`` whatever the
    data size.
    """
    top = usable_quotes(quotes).orderBy("price", "position").limit(k)
    return top.select(F.array_sort(F.collect_list(F.struct("price", "position", "symbol", "company_name")))).scalar()


def suggestions(balances_df: DataFrame, quotes: DataFrame, k: int = 5) -> DataFrame:
    """Per owner with savings, the k cheapest companies whose one share fits.

    An owner's list is a prefix of the same global price order, so only the
    global k cheapest quotes are needed; they travel as a k-element array.
    """
    owners = balances_df.where(F.col("remaining") > 0).select("owner", "remaining")
    rem = F.col("remaining").cast("double")
    with_top = owners.select("owner", "remaining", cheapest(quotes, k).alias("_top"))
    picks = with_top.select("owner", "remaining", F.posexplode(
        F.filter(F.col("_top"), lambda x: x["price"] <= rem)).alias("i", "q"))
    return picks.select("owner", (F.col("i") + 1).cast("int").alias("rank"), "q.position", "q.symbol",
                        "q.company_name", "q.price", "remaining",
                        (F.col("q.price") / rem * 100).alias("savings_usage_pct"))
