"""Ledger summaries: balances, month and category totals, serials, listings.

Inputs are the ``income`` and ``expenses`` tables.  Every function keeps all
owners at once; ``owner`` is always part of the grouping key.  Money sums are
decimal, so results do not depend on partitioning.  Where both ledgers feed
one result they are stacked with ``unionByName`` and aggregated once, which
is one shuffle with map-side partial aggregation, and keeps owners that
appear on only one side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import month_name, month_name_of, period_text
from ledgerspark.functions.text import none_text, rupee_text, short_float_text
from ledgerspark.operators.ranking import row_numbers

SUM_TYPE = "decimal(38,2)"


def zero() -> Column:
    return F.lit(0).cast(SUM_TYPE)


def total(c: str | Column) -> Column:
    """Sum as decimal(38,2); NULL amounts ignored, NULL when none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(SUM_TYPE)


def total0(c: str | Column) -> Column:
    """Sum as decimal(38,2), 0 for a side with no amounts."""
    return F.coalesce(total(c), zero())


def stacked(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Both ledgers as ``owner, date, income, expense, type, category, id``.

    ``income`` holds the income amount (NULL on expense rows) and vice
    versa; ``category`` is the income source or the expense category.
    """
    inc = income.select("owner", "date", F.col("amount").alias("income"),
                        F.lit(None).cast("decimal(18,2)").alias("expense"),
                        F.lit("Income").alias("type"), F.col("source").alias("category"), "id")
    exp = expenses.select("owner", "date", F.lit(None).cast("decimal(18,2)").alias("income"),
                          F.col("amount").alias("expense"),
                          F.lit("Expense").alias("type"), "category", "id")
    return inc.unionByName(exp)


def in_period(df: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Rows dated in [start, end], both ends inclusive."""
    return df.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


LEDGER_TOTALS = "owner string, type string, category string, month_no int, amount decimal(38,2), amounts bigint, rows bigint"


def ledger_totals(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Amount per owner, type, source or category, and calendar month, with the rows and non-NULL amounts behind it.

    Balances, month totals, shares and grids are all sums of these few rows per
    owner, so one scan and one shuffle of the ledgers serve them all (see
    ``as_ledgers``).  With the row counts, totals can be updated from changes.
    """
    amount = F.coalesce("income", "expense")
    return (stacked(income, expenses).where(F.col("owner").isNotNull())
            .groupBy("owner", "type", "category", F.month("date").alias("month_no"))
            .agg(total(amount).alias("amount"), F.count(amount).alias("amounts"), F.count(F.lit(1)).alias("rows")))


def by_owner(totals: DataFrame) -> DataFrame:
    """``totals`` with all of an owner's few rows in one partition, so that no sum of them needs a further shuffle."""
    n = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # without a number, partitions could be merged
    return totals.repartition(n, "owner")


def updated_totals(totals: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``ledger_totals`` after some rows came and others went, given the totals of both.

    A source, category or month that no row has any more disappears.
    """
    negative = removed.select("owner", "type", "category", "month_no", *[(-F.col(c)).cast(removed.schema[c].dataType).alias(c)
                                                                         for c in ("amount", "amounts", "rows")])
    summed = (by_owner(totals.unionByName(added).unionByName(negative)).groupBy("owner", "type", "category", "month_no")
              .agg(total("amount").alias("amount"), F.sum("amounts").alias("amounts"), F.sum("rows").alias("rows")))
    return summed.where("rows > 0").withColumn("amount", F.when(F.col("amounts") > 0, F.col("amount")))


def as_ledgers(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ledger_totals`` as an income and an expense ledger of few rows, dated on the first of their month."""
    day = F.make_date(F.lit(2000), "month_no", F.lit(1)).alias("date")
    return tuple(totals.where(F.col("type") == kind).select(F.lit(None).cast("bigint").alias("id"), "owner", "amount", day, F.col("category").alias(column))
                 for kind, column in (("Income", "source"), ("Expense", "category")))


def balances(income: DataFrame, expenses: DataFrame, start=None, end=None) -> DataFrame:
    """``owner, total_income, total_expense, remaining`` per non-NULL owner.

    All dates when ``start``/``end`` are omitted, otherwise only rows dated in
    the inclusive period (owners without rows there get no row).
    """
    rows = stacked(income, expenses).where(F.col("owner").isNotNull())
    if start is not None:
        rows = in_period(rows, start, end)
    return (rows.groupBy("owner")
            .agg(total0("income").alias("total_income"), total0("expense").alias("total_expense"))
            .withColumn("remaining", (F.col("total_income") - F.col("total_expense")).cast(SUM_TYPE)))


def month_name_totals(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Income and expense per owner and calendar month, years merged."""
    rows = stacked(income, expenses).where(F.col("owner").isNotNull() & F.col("date").isNotNull())
    return (rows.groupBy("owner", F.month("date").alias("month_no"))
            .agg(total0("income").alias("income"), total0("expense").alias("expense"))
            .select("owner", "month_no", month_name_of(F.col("month_no")).alias("month_name"),
                    "income", "expense"))


def income_by_source(income: DataFrame) -> DataFrame:
    """All-time income per owner and source; NULL owners and sources left out."""
    return (income.where(F.col("owner").isNotNull() & F.col("source").isNotNull())
            .groupBy("owner", "source").agg(total("amount").alias("amount")))


def expense_by_category(expenses: DataFrame) -> DataFrame:
    """All-time spending per owner and category; NULL owners and categories left out."""
    return (expenses.where(F.col("owner").isNotNull() & F.col("category").isNotNull())
            .groupBy("owner", "category").agg(total("amount").alias("amount")))


def month_category_grid(expenses: DataFrame) -> DataFrame:
    """Spending in each of twelve calendar months for every owner category.

    The ledger is first summed per month.  In month order, each of these few
    sums also yields the months without spending up to the next one, so there
    is no cross product.  Income is always 0 because income rows carry no
    category.
    """
    rows = expenses.where(F.col("owner").isNotNull() & F.col("category").isNotNull())
    month = F.coalesce(F.month("date"), F.lit(0))  # undated spending is in no month, but its category has a grid
    sums = rows.groupBy("owner", "category", month.alias("_month")).agg(total0("amount").alias("amount"))
    in_order = Window.partitionBy("owner", "category").orderBy("_month")
    first = F.when(F.lag("_month").over(in_order).isNull(), F.least("_month", F.lit(1))).otherwise(F.col("_month"))
    last = F.lead("_month", 1, 13).over(in_order) - 1
    months = (sums.select("*", first.alias("_first"), last.alias("_last"))
              .select("owner", "category", "_month", "amount", F.explode(F.sequence("_first", "_last")).alias("month_no"))
              .where("month_no > 0"))
    return months.select("owner", "category", "month_no", month_name_of(F.col("month_no")).alias("month_name"), zero().alias("income"),
                         F.when(F.col("month_no") == F.col("_month"), F.col("amount")).otherwise(zero()).alias("expense"))


def daily_expenses(expenses: DataFrame) -> DataFrame:
    """Spending per owner and date; gaps are not filled."""
    return (expenses.where(F.col("owner").isNotNull() & F.col("date").isNotNull())
            .groupBy("owner", "date").agg(total("amount").alias("total")))


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Spending per owner and 'YYYY-MM'; gaps are not filled."""
    return (expenses.where(F.col("owner").isNotNull() & F.col("date").isNotNull())
            .groupBy("owner", period_text(F.col("date")).alias("period"))
            .agg(total("amount").alias("total")))


def _month_filter(rows: DataFrame, period: str | None) -> DataFrame:
    rows = rows.where(F.col("date").isNotNull())
    if period is not None:
        first = dt.date.fromisoformat(period + "-01")
        rows = rows.where(F.col("date").between(F.lit(first), F.last_day(F.lit(first))))
    return rows


def month_breakdown(income: DataFrame, expenses: DataFrame, period: str | None = None) -> DataFrame:
    """Income per source and spending per category per owner and month.

    A NULL source or category is a group of its own.
    """
    rows = _month_filter(stacked(income, expenses).where(F.col("owner").isNotNull()), period)
    return (rows.groupBy("owner", period_text(F.col("date")).alias("period"), "type", "category")
            .agg(total(F.coalesce("income", "expense")).alias("amount")))


def month_balance(income: DataFrame, expenses: DataFrame, period: str | None = None) -> DataFrame:
    """Income, expense and remainder per owner and month."""
    rows = _month_filter(stacked(income, expenses).where(F.col("owner").isNotNull()), period)
    return (rows.groupBy("owner", period_text(F.col("date")).alias("period"))
            .agg(total0("income").alias("income"), total0("expense").alias("expense"))
            .withColumn("remaining", (F.col("income") - F.col("expense")).cast(SUM_TYPE)))


def active_periods(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Distinct months with any ledger row per owner, numbered in order."""
    months = (stacked(income, expenses)
              .where(F.col("owner").isNotNull() & F.col("date").isNotNull())
              .select("owner", period_text(F.col("date")).alias("period")).distinct())
    # A holder has few months, so a plain window numbers them.
    return months.withColumn("position", F.row_number().over(Window.partitionBy("owner").orderBy("period"))) \
        .withColumn("position", F.col("position").cast("int"))


def income_by_grain(income: DataFrame) -> DataFrame:
    """Income per owner per week (from Monday), month and year.

    Each row is expanded to its three period keys and aggregated once.
    """
    rows = income.where(F.col("owner").isNotNull() & F.col("date").isNotNull())
    keyed = rows.select("owner", "amount", F.explode(F.array(
        F.struct(F.lit("week").alias("grain"), F.trunc("date", "week").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("date", "month").alias("period_start")),
        F.struct(F.lit("year").alias("grain"), F.trunc("date", "year").alias("period_start")),
    )).alias("k"))
    return (keyed.groupBy("owner", F.col("k.grain").alias("grain"), F.col("k.period_start").alias("period_start"))
            .agg(total("amount").alias("amount"), F.count(F.lit(1)).alias("rows")))


def with_serial(df: DataFrame) -> DataFrame:
    """Add ``sr_no``: an owner's rows numbered from 1 in ascending id."""
    return row_numbers(df.where(F.col("owner").isNotNull()), ["owner"], ["id"], "sr_no")


def ledger_serials(expenses: DataFrame, income: DataFrame, goals: DataFrame) -> DataFrame:
    """Serial numbers of every owner's expenses, income rows and goals."""
    rows = (expenses.select(F.lit("expenses").alias("ledger"), "id", "owner")
            .unionByName(income.select(F.lit("income").alias("ledger"), "id", "owner"))
            .unionByName(goals.select(F.lit("goals").alias("ledger"), "id", "owner"))
            .where(F.col("owner").isNotNull()))
    return row_numbers(rows, ["ledger", "owner"], ["id"], "sr_no").select("ledger", "id", "owner", "sr_no")


HISTORY_ORDERS = {
    "newest": lambda: [F.col("date").desc_nulls_last(), F.col("sr_no")],
    "oldest": lambda: [F.col("date").asc_nulls_last(), F.col("sr_no")],
    "highest": lambda: [F.col("amount").desc_nulls_last(), F.col("sr_no")],
    "lowest": lambda: [F.col("amount").asc_nulls_last(), F.col("sr_no")],
    "serial": lambda: [F.col("sr_no")],
}


def expense_history(expenses: DataFrame, order: str = "newest") -> DataFrame:
    """Every owner's expenses in a display order, serials fixed first, ids hidden.

    Only ids and what they are sorted by are numbered; the rows, with their
    long descriptions, join the numbers at the end.
    """
    if order not in HISTORY_ORDERS:
        raise ValueError(f"order must be one of {sorted(HISTORY_ORDERS)}")
    sorted_by = {"newest": ["date"], "oldest": ["date"], "serial": []}.get(order, ["amount"])
    numbered = with_serial(expenses.select("id", "owner", *sorted_by))
    if order == "serial":
        ranked = numbered.withColumn("position", F.col("sr_no"))
    else:
        ranked = row_numbers(numbered, ["owner"], HISTORY_ORDERS[order](), "position")
    return expenses.join(ranked.select("id", "position", "sr_no"), "id").select("owner", "position", "sr_no", "amount", "date", "category", "description")


def income_history(income: DataFrame) -> DataFrame:
    """Every owner's income rows with the serials that edits name them by, ids hidden."""
    return with_serial(income).select("owner", "sr_no", "amount", "source", "date", "description")


def goal_funding_gap(goals: DataFrame, income: DataFrame, expenses: DataFrame, as_of) -> DataFrame:
    """Amount each goal still lacks, and the months until the holder's savings of the last year fill it."""
    day = F.lit(as_of).cast("date")
    year = lambda df, sign: df.where(F.col("date").between(F.date_sub(day, 365), day)).select(
        "owner", (F.col("amount") * sign).alias("amount"))
    saved = (year(income, 1).unionByName(year(expenses, -1)).groupBy("owner")
             .agg((F.coalesce(F.sum("amount"), F.lit(0)).cast("double") * 30 / 366).alias("monthly_savings")))
    gap = F.when(F.col("saved_amount").isNotNull(), F.greatest(
        F.col("goal_amount") - F.col("saved_amount"), F.lit(0).cast("decimal(19,2)"))).cast("decimal(19,2)")
    rows = goals.join(saved, "owner", "left").withColumns(
        {"gap": gap, "monthly_savings": F.coalesce("monthly_savings", F.lit(0.0))})
    months = F.when(F.col("gap") == 0, F.lit(0.0)).when(
        F.col("monthly_savings") > 0, F.try_divide(F.col("gap").cast("double"), "monthly_savings"))
    return rows.select("id", "owner", "goal_amount", "saved_amount", "gap", "monthly_savings",
                       months.alias("months_needed"))


def category_month_trend(expenses: DataFrame) -> DataFrame:
    """Spending per holder, category and month against the month before, to flag what grows."""
    month = F.trunc("date", "month")
    sums = (expenses.where("owner IS NOT NULL AND category IS NOT NULL AND date IS NOT NULL")
            .groupBy("owner", "category", month.alias("month"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))
    earlier = Window.partitionBy("owner", "category").orderBy("month")
    near = F.lag("month").over(earlier) == F.add_months("month", -1)
    previous = F.when(F.lag("month").over(earlier).isNotNull(),
                      F.when(near, F.lag("amount").over(earlier)).otherwise(F.lit(0).cast("decimal(38,2)")))
    change = (F.col("amount") - F.col("previous")).cast("decimal(38,2)")
    rows = sums.withColumn("previous", previous).withColumn("change", change)
    return rows.select("owner", "category", F.date_format("month", "yyyy-MM").alias("period"), "amount", "previous", "change",
                       (F.try_divide(F.col("change").cast("double"), F.col("previous").cast("double")) * 100).alias("change_pct"),
                       F.coalesce(F.col("change") > 0, F.lit(False)).alias("grows"))


def wide_ledger(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Both ledgers in one wide table, NULL where a column does not apply."""
    inc = income.select(F.lit("income").alias("kind"), "id", "owner", "date", "description",
                        F.col("amount").alias("income"), "source")
    exp = expenses.select(F.lit("expense").alias("kind"), "id", "owner", "date", "description",
                          F.col("amount").alias("expense"), "category")
    return (inc.unionByName(exp, allowMissingColumns=True)
            .select("kind", "id", "owner", "date", "income", "expense", "source", "category", "description"))


def timeline(income: DataFrame, expenses: DataFrame, start, end) -> DataFrame:
    """In-period rows of both ledgers marked Income or Expense, duplicates kept."""
    inc = income.select(F.lit("Income").alias("type"), "id", "owner", "date", "amount",
                        F.col("source").alias("category"), "description")
    exp = expenses.select(F.lit("Expense").alias("type"), "id", "owner", "date", "amount",
                          "category", "description")
    return in_period(inc.unionByName(exp), start, end)


def ledger_month_keys(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Month name and 'YYYY-MM' of every ledger row."""
    rows = (income.select(F.lit("income").alias("kind"), "id", "date")
            .unionByName(expenses.select(F.lit("expense").alias("kind"), "id", "date")))
    return rows.select("kind", "id", "date", month_name(F.col("date")).alias("month_name"),
                       period_text(F.col("date")).alias("period"))


def month_bounds(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """First day, last day and length of every month present in the ledgers."""
    months = (income.select("date").unionByName(expenses.select("date"))
              .where(F.col("date").isNotNull())
              .select(F.trunc("date", "month").alias("first_day")).distinct())
    return months.select(period_text(F.col("first_day")).alias("period"), "first_day",
                         F.last_day("first_day").alias("last_day"),
                         (F.datediff(F.last_day("first_day"), F.col("first_day")) + 1).alias("days"))


def income_gate(entries: DataFrame, income: DataFrame) -> DataFrame:
    """Whether each owner posting expense entries has any income row."""
    posters = (entries.where(F.col("owner").isNotNull()).select("owner", "seq").distinct()
               .groupBy("owner").agg(F.count(F.lit(1)).alias("entries")))
    earners = income.where(F.col("owner").isNotNull()).select("owner").distinct() \
        .withColumn("has_income", F.lit(True))
    return (posters.join(earners, "owner", "left")
            .select("owner", F.coalesce("has_income", F.lit(False)).alias("has_income"), "entries"))


def email_lookup(usernames: DataFrame, users: DataFrame) -> DataFrame:
    """Registered name and email per username; a missing holder's email is ''."""
    wanted = usernames.select("username").where(F.col("username").isNotNull())
    return lookup(users.select("username", "name", "email"), "username", wanted, {"email": ""})


def expense_labels(expenses: DataFrame) -> DataFrame:
    """Pick-list label per expense: serial, description and amount.

    Only the columns that a label shows are numbered, as numbering shuffles and stores its rows.
    """
    numbered = with_serial(expenses.select("id", "owner", "amount", "description"))
    amount_repr = F.when(F.col("amount").isNull(), F.lit("None")).otherwise(short_float_text(F.col("amount")))
    label = F.concat(F.lit("Sr No: "), F.col("sr_no").cast("string"), F.lit(" - "),
                     none_text(F.col("description")), F.lit(" ("), amount_repr, F.lit(" INR)"))
    return numbered.select("id", "owner", "sr_no", label.alias("label"),
                           rupee_text(F.col("amount")).alias("amount_text"))


def goal_progress(goals: DataFrame) -> DataFrame:
    """Percentage saved of every goal, rounded half-to-even to 2 places."""
    numbered = with_serial(goals)
    pct = F.try_divide(F.col("saved_amount").cast("double"), F.col("goal_amount").cast("double")) * 100
    return numbered.select("id", "owner", "sr_no", "goal_amount", "saved_amount",
                           F.bround(pct, 2).alias("progress_pct"))


def purchase_listing(lots: DataFrame, owners: list[str] | None = None) -> DataFrame:
    """Every stock lot with symbol, name, date, quantity and price."""
    if owners is not None:
        lots = lots.where(F.col("owner").isin(owners))
    return lots.select("id", "owner", "stock_symbol", "stock_name", "purchase_date", "quantity",
                       "purchase_price")


def source_listing(sources: DataFrame, owners: list[str] | None = None) -> DataFrame:
    """Registered income sources as stored, of all holders or of ``owners``."""
    chosen = sources.where(F.col("owner").isNotNull())
    return (chosen if owners is None else for_owners(chosen, owners)).select("id", "owner", "name")


def for_owners(df: DataFrame, owners: list[str], columns: list[str] | None = None) -> DataFrame:
    """Rows of any owned table belonging to ``owners`` (exact match), optionally projected."""
    out = df.where(F.col("owner").isin(list(owners)))
    return out.select(*columns) if columns else out


def lookup(df: DataFrame, key: str, keys: DataFrame, default: dict[str, object] | None = None) -> DataFrame:
    """Rows of ``df`` for each value in ``keys`` (one column named ``key``).

    A key with no row still gets one, with ``found`` false and the columns of
    ``default`` (e.g. ``{'email': ''}``) filled in.
    """
    hit = df.withColumn("_found", F.lit(True))
    j = keys.select(key).distinct().join(hit, key, "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    cols = [F.col(key), found.alias("found")]
    for c in df.columns:
        if c == key:
            continue
        if default and c in default:
            cols.append(F.when(found, F.col(c)).otherwise(F.lit(default[c])).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def with_income(df: DataFrame, income: DataFrame) -> DataFrame:
    """Rows whose owner has at least one income row (any amount)."""
    return df.join(income.select("owner").where(F.col("owner").isNotNull()).distinct(), "owner", "left_semi")


def without_income(df: DataFrame, income: DataFrame) -> DataFrame:
    """Rows whose owner has no income row at all."""
    return df.join(income.select("owner").where(F.col("owner").isNotNull()).distinct(), "owner", "left_anti")
