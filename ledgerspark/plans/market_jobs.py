"""Market jobs: clean daily bars, price windows, indicators, quotes, suggestions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import to_date
from ledgerspark.operators import ledger as L
from ledgerspark.operators import market as M
from ledgerspark.operators import outcomes
from ledgerspark.plans.params import AS_OF, WINDOW_START
from ledgerspark.session import work_root
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load, read_companies, table_path

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars of the data set in ``root``."""
    return M.daily_bars(load(spark, root, "price_bars"))


def window_closes(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF,
                  symbols: list[str] | None = None) -> DataFrame:
    return M.closes(M.daily_bars(load(spark, root, "price_bars"), start, as_of, ("close",)), start, as_of, symbols)


def price_bar_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw feed and publish the daily bars for the market jobs."""
    out = out or f"{work_root(spark)}/ledgerspark/market"
    version = versions.publish(spark, out, {"daily_bars": bars(spark, root).select(*BAR_COLUMNS)})
    return versions.read_published(spark, out, "daily_bars", version)


def price_history_window(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF,
                         symbols: list[str] | None = None) -> DataFrame:
    return window_closes(spark, root, start, as_of, symbols)


def latest_close(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return M.latest_close(M.daily_bars(load(spark, root, "price_bars"), end=as_of, fields=("close",)), as_of)


def quotes_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    companies = read_companies(spark, table_path(root, "companies"))
    return M.company_quotes(companies, M.latest_close(M.daily_bars(load(spark, root, "price_bars"), end=as_of, fields=("close",)), as_of))


def company_quotes(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return quotes_of(spark, root, as_of)


def company_symbol_resolve(spark: SparkSession, root: str) -> DataFrame:
    return M.resolve_symbols(read_companies(spark, table_path(root, "companies")))


def daily_returns(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF) -> DataFrame:
    return M.with_returns(window_closes(spark, root, start, as_of)).select("symbol", "date", "close", "return_pct")


def bollinger_bands(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF,
                    n: int = 20, k: float = 2.0) -> DataFrame:
    return M.with_bollinger(window_closes(spark, root, start, as_of), n, k)


def support_level(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF) -> DataFrame:
    return M.support_levels(window_closes(spark, root, start, as_of))


def price_trend_line(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF,
                     horizon: int = 30) -> DataFrame:
    return M.trend_lines(window_closes(spark, root, start, as_of), horizon)


def symbol_analysis(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF) -> DataFrame:
    return M.symbol_analysis(window_closes(spark, root, start, as_of))


def purchased_price_history(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Trailing year of closes of every symbol any holder has bought."""
    bought = load(spark, root, "stock_purchases").select(F.col("stock_symbol").alias("symbol")) \
        .where(F.col("symbol").isNotNull()).distinct()
    end = to_date(as_of)
    start = spark.range(1).select(F.add_months(F.lit(end), -12)).first()[0]
    return window_closes(spark, root, start, end).join(bought, "symbol", "left_semi").select("symbol", "date", "close")


def affordable_pairs(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    balances = L.balances(load(spark, root, "income"), load(spark, root, "expenses"))
    return M.affordable_pairs(balances, quotes_of(spark, root, as_of))


def affordable_counts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    balances = L.balances(load(spark, root, "income"), load(spark, root, "expenses"))
    return M.affordable_counts(balances, quotes_of(spark, root, as_of))


def portfolio_performance(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Publish the day's clean bars, then value every stock lot from the published table."""
    quotes = M.latest_close(price_bar_load(spark, root), as_of)
    return M.lot_performance(load(spark, root, "stock_purchases"), quotes)


def portfolio_value_history(spark: SparkSession, root: str, start=WINDOW_START, as_of=AS_OF) -> DataFrame:
    """What every holder's shares had cost and were worth, day by day."""
    closes = M.daily_bars(load(spark, root, "price_bars"), end=as_of, fields=("close",))
    return outcomes.portfolio_values(load(spark, root, "stock_purchases"), closes, to_date(start), to_date(as_of))


def suggestion_backtest(spark: SparkSession, root: str, as_of=AS_OF, months: int = 12, k: int = 5) -> DataFrame:
    """The stock suggestions of past months' ends, and their return up to ``as_of``."""
    this_month = to_date(as_of).replace(day=1)
    days = [d.date() - dt.timedelta(days=1) for d in pd.date_range(end=this_month, periods=months, freq="MS")]
    closes = M.daily_bars(load(spark, root, "price_bars"), end=as_of, fields=("close",))
    quotes = outcomes.quotes_on(read_companies(spark, table_path(root, "companies")), closes, days, to_date(as_of))
    return outcomes.suggestion_outcomes(outcomes.balances_on(load(spark, root, "income"), load(spark, root, "expenses"), days), quotes, k)


def stock_suggestions(spark: SparkSession, root: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    balances = L.balances(load(spark, root, "income"), load(spark, root, "expenses"))
    return M.suggestions(balances, quotes_of(spark, root, as_of), k)


def suggestion_labels(spark: SparkSession, root: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """One-line pick-list label of each holder's stock suggestions.

    ``label`` reads 'Company (SYMBOL) - 1,234.50' and ``usage_text`` the
    share of savings one share uses, e.g. '12.34%'.
    """
    s = stock_suggestions(spark, root, as_of, k)
    label = F.concat(F.coalesce("company_name", F.lit("")), F.lit(" ("), F.col("symbol"), F.lit(") - "),
                     F.format_number("price", 2))
    return s.select("owner", "rank", "symbol", label.alias("label"),
                    F.concat(F.format_number("savings_usage_pct", 2), F.lit("%")).alias("usage_text"))
