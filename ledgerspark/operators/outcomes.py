"""How past decisions turned out: the daily worth of portfolios, and the return of former stock suggestions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import stacked, total0
from ledgerspark.operators.market import usable_quotes


def carried_prices(closes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Per symbol, its price on every day of the period: ``since`` and ``prices``, one for each day from then on.

    A close is the price until the next one that is not NULL, also over the start of the
    period.  The array is as long as the period, however much data there is.
    """
    day = F.greatest("date", F.lit(start))
    # Of the closes before the period, only the last one matters.
    known = closes.where(F.col("close").isNotNull() & (F.col("date") <= F.lit(as_of))).groupBy("symbol", day.alias("day")).agg(
        F.max_by("close", "date").alias("close"))
    steps = F.array_sort(F.collect_list(F.struct("day", "close")))
    until = lambda i: F.coalesce(F.get("steps", i + 1)["day"], F.date_add(F.lit(as_of), 1))
    return known.groupBy("symbol").agg(steps.alias("steps")).select(
        "symbol", F.get("steps", F.lit(0))["day"].alias("since"),
        F.flatten(F.transform("steps", lambda s, i: F.array_repeat(s["close"], F.date_diff(until(i), s["day"])))).alias("prices"))


def portfolio_values(lots: DataFrame, closes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Cost and worth of the lots that each holder held on each day from ``start`` to ``as_of``.

    A lot is held from its purchase to the day before its sale.  Lots whose symbol has no
    price yet count as ``unpriced`` and add nothing to ``value``.  Lots without owner, date,
    quantity or price are left out, as are sold ones without a selling date.  Each lot is
    spread over its days only inside the task that sums them up, so the shuffle holds sums.
    """
    first = F.greatest("purchase_date", F.lit(start))
    last = F.when(F.col("sold"), F.least(F.date_sub("sell_date", 1), F.lit(as_of))).otherwise(F.lit(as_of))
    complete = lots.dropna(subset=["owner", "purchase_date", "quantity", "purchase_price"]).where("sold IS NOT TRUE OR sell_date IS NOT NULL")
    held = complete.select("owner", "stock_symbol", "quantity", (F.col("quantity") * F.col("purchase_price")).alias("cost"),
                           first.alias("since_day"), last.alias("last_day")).where("since_day <= last_day")
    daily = held.join(carried_prices(closes, start, as_of), F.col("stock_symbol") == F.col("symbol"), "left").select(
        "owner", "quantity", "cost", "since", "prices", F.explode(F.sequence("since_day", "last_day")).alias("date"))
    price = F.get("prices", F.date_diff("date", "since"))
    return daily.groupBy("owner", "date").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("cost").alias("cost"), F.sum(F.coalesce(F.col("quantity") * price, F.lit(0.0))).alias("value"),
        F.count_if(price.isNull()).alias("unpriced"))


def balances_on(income: DataFrame, expenses: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """``day, owner, remaining``: what each holder had saved by each of a few days, from one scan of the ledgers."""
    rows = stacked(income, expenses).where(F.col("owner").isNotNull() & (F.col("date") <= F.lit(max(days))))
    until = lambda day, amount: total0(F.when(F.col("date") <= F.lit(day), F.col(amount)))
    saved = lambda day: until(day, "income") - until(day, "expense")
    each = F.array(*[F.struct(F.lit(day).alias("day"), saved(day).alias("remaining")) for day in days])
    return rows.groupBy("owner").agg(each.alias("saved")).select("owner", F.inline("saved")).select("day", "owner", "remaining")


def quotes_on(companies: DataFrame, closes: DataFrame, days: Sequence[dt.date], as_of: dt.date) -> DataFrame:
    """Every listed company's quote on each of ``days`` (``price``) and on ``as_of`` (``later_price``).

    A quote is the last bar's close, even if that is NULL.
    """
    quote = lambda day: F.max_by("close", F.when(F.col("date") <= F.lit(day), F.col("date")))
    each = F.array(*[F.struct(F.lit(day).alias("day"), quote(day).alias("price")) for day in days])
    quotes = closes.groupBy("symbol").agg(each.alias("quotes"), quote(as_of).alias("later_price"))
    return companies.join(quotes, "symbol").select("position", "symbol", "company_name", "later_price", F.inline("quotes"))


def suggestion_outcomes(balances: DataFrame, quotes: DataFrame, k: int = 5) -> DataFrame:
    """What was suggested on each day, to how many holders, and its return since.

    A holder was suggested the ``k`` cheapest companies if one share fitted their savings,
    so only the k cheapest of a day can appear: they travel as one short array a day.
    """
    company = F.struct("price", "position", "symbol", "company_name", "later_price")
    order = Window.partitionBy("day").orderBy(company)
    cheapest = usable_quotes(quotes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    best = cheapest.groupBy("day").agg(F.array_sort(F.collect_list(company)).alias("best"))
    fits = F.filter("best", lambda c: c["price"] <= F.col("remaining").cast("double"))
    picks = balances.where("remaining > 0").join(F.broadcast(best), "day").select("day", F.posexplode(fits).alias("rank", "c"))
    return (picks.groupBy("day", "rank", "c").agg(F.count(F.lit(1)).alias("holders"))
            .select(F.col("day").alias("suggested_on"), "c.position", "c.symbol", "c.company_name", "holders", "c.price", "c.later_price",
                    ((F.col("c.later_price") / F.col("c.price") - 1) * 100).alias("return_pct")))
