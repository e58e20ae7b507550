"""Reviews of stored ledgers: statements, overdrawn stretches, faulty rows, double entries and unbooked purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import has_content
from ledgerspark.operators.ledger import SUM_TYPE, stacked, zero
from ledgerspark.operators.ranking import row_numbers, running_totals
from ledgerspark.session import work_root


def overdraft_periods(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Every unbroken stretch of days on which an owner had spent more than they had ever earned.

    ``end_date`` is NULL while the balance is still below 0.  Rows without
    owner, date or amount are left out; future and repeated rows count.  The
    ledgers are first summed per owner and date, so the windows that carry
    the balance run over days, not over transactions.
    """
    rows = stacked(income, expenses).where(F.coalesce("income", "expense").isNotNull()
                                           & F.col("owner").isNotNull() & F.col("date").isNotNull())
    change = F.coalesce(F.sum("income"), zero()) - F.coalesce(F.sum("expense"), zero())
    by_date = Window.partitionBy("owner").orderBy("date")
    days = (rows.groupBy("owner", "date").agg(change.cast(SUM_TYPE).alias("change"))
            .select("owner", "date", F.lead("date").over(by_date).alias("next_date"),
                    F.sum("change").over(by_date).cast(SUM_TYPE).alias("balance")))
    begins = (F.col("balance") < 0) & F.coalesce(F.lag("balance").over(by_date) >= 0, F.lit(True))
    numbered = days.withColumn("_begins", begins.cast("int")).withColumn("_stretch", F.sum("_begins").over(by_date))
    return (numbered.where("balance < 0").groupBy("owner", "_stretch")
            .agg(F.min("date").alias("start_date"), F.date_sub(F.max_by("next_date", "date"), 1).alias("end_date"),
                 F.min("balance").alias("lowest"))
            .drop("_stretch"))


def broken_rules(table: DataFrame, name: str, rules: dict[str, Column]) -> DataFrame:
    """``table_name, id, rule``: a row for every rule (a condition that must not be true) that a row breaks."""
    broken = F.array_compact(F.array(*[F.when(fault, F.lit(rule)) for rule, fault in rules.items()]))
    return table.select(F.lit(name).alias("table_name"), "id", F.explode(broken).alias("rule"))


def ledger_audit(users: DataFrame, expenses: DataFrame, income: DataFrame, sources: DataFrame, goals: DataFrame,
                 lots: DataFrame, as_of) -> DataFrame:
    """Every fault of every stored row; a row with several faults gives several rows.

    Each table is scanned once: its owners and sources are looked up by joins,
    and all rules are judged on the joined row.
    """
    names = users.select(F.col("username").alias("_user")).where("_user IS NOT NULL").distinct()
    registered = (sources.where("owner IS NOT NULL AND name IS NOT NULL")
                  .select(F.col("owner").alias("_owner"), F.col("name").alias("_source")).distinct())

    def with_user(table: DataFrame) -> DataFrame:
        return table.join(names, table["owner"] == names["_user"], "left")

    def missing_or(column: str, fault: Column) -> Column:
        return F.col(column).isNull() | fault

    unknown_owner = {"unknown_owner": F.col("_user").isNull()}
    booked = unknown_owner | {"bad_amount": missing_or("amount", F.col("amount") < 0),
                              "bad_date": missing_or("date", F.col("date") > F.lit(as_of).cast("date"))}
    earned = with_user(income).join(registered, (income["owner"] == registered["_owner"])
                                    & (income["source"] == registered["_source"]), "left")
    audited = [
        broken_rules(with_user(expenses), "expenses", booked),
        broken_rules(earned, "income", booked | {"unregistered_source": F.col("_source").isNull()}),
        broken_rules(with_user(sources), "sources", unknown_owner | {"blank_text": ~has_content(F.col("name"))}),
        broken_rules(with_user(goals), "goals", unknown_owner | {
            "bad_amount": F.col("goal_amount") <= 0, "blank_text": ~has_content(F.col("description")),
            "bad_saved": (F.col("saved_amount") < 0) | (F.col("saved_amount") > F.col("goal_amount"))}),
        broken_rules(with_user(lots), "stock_purchases",
                     unknown_owner | {"bad_quantity": missing_or("quantity", F.col("quantity") < 1)}),
    ]
    out = audited[0]
    for rows in audited[1:]:
        out = out.unionByName(rows)
    return out


def double_entries(expenses: DataFrame) -> DataFrame:
    """Expenses with the owner, date, amount and description of an earlier one, numbered per original.

    Few entries are repeated.  A count of short hashes leaves those that may
    be, and only these are compared in full, by a digest of their descriptions,
    and numbered; a group may span many tasks.
    """
    work_root(expenses.sparkSession)
    same = ["owner", "date", "amount", "_text"]
    given = expenses.where("owner IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL AND description IS NOT NULL")
    hashed = given.select("id", "owner", "date", "amount", "description", F.xxhash64("owner", "date", "amount", "description").alias("_hash"))
    seen = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    alike = hashed.join(seen.hint("shuffle_hash"), "_hash", "left_semi").drop("_hash").checkpoint()
    keyed = alike.select("id", "owner", "date", "amount", F.sha2("description", 256).alias("_text"))
    first = keyed.groupBy(*same).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    numbered = row_numbers(keyed.join(first.drop("_rows"), same), same, ["id"], "_number").where("_number > 1")
    copies = numbered.select("id", "first_id", (F.col("_number") - 1).alias("copy_no"))
    return copies.join(alike, "id").select("id", "first_id", "copy_no", "owner", "date", "amount", "description")


def account_statements(income: DataFrame, expenses: DataFrame, start, end) -> DataFrame:
    """Each owner's opening balance and transactions of the period, with the balance after every line.

    The opening balance is line 0 and the first amount of the running total,
    which splits over tasks, so an owner's statement can have any length.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    ledgers = [income.withColumn("category", F.col("source")), expenses]
    lines = None
    for rank, (kind, sign, ledger) in enumerate(zip(("Income", "Expense"), (1, -1), ledgers), 1):
        own = ledger.where((F.col("date") <= last) & F.col("owner").isNotNull()).select(
            "owner", F.lit(kind).alias("type"), "id", "date", "amount", "category", "description",
            F.coalesce(F.col("amount") * sign, F.lit(0)).cast("decimal(18,2)").alias("_change"), F.lit(rank).alias("_rank"))
        lines = own if lines is None else lines.unionByName(own)
    before = F.sum(F.when(F.col("date") < first, F.col("_change")))
    opening = (lines.groupBy("owner").agg(F.coalesce(before, zero()).cast(SUM_TYPE).alias("_change"), F.max("date").alias("_last"))
               .where(F.col("_last") >= first)
               .select("owner", "_change", F.lit("Opening").alias("type"), first.alias("date"), F.lit(0).alias("_rank")))
    rows = lines.where(F.col("date") >= first).unionByName(opening, allowMissingColumns=True)
    order = [F.col("_rank") > 0, "date", "_rank", "id"]
    counted = running_totals(rows, ["owner"], order, {"_line": F.lit(1), "_balance": F.col("_change")})
    return counted.select("owner", (F.col("_line") - 1).cast("bigint").alias("line_no"), "type", "id", "date", "amount", "category",
                          "description", F.col("_balance").cast(SUM_TYPE).alias("balance"))


def lot_cost(quantity: Column, price: Column) -> Column:
    """quantity * price in cents, halves away from zero, from the shortest decimal of the double; NULL if none can hold it."""
    exact = (quantity * price).cast("string")
    return F.coalesce(F.round(exact.try_cast("decimal(38,18)"), 2).cast(SUM_TYPE), exact.try_cast(SUM_TYPE))


def purchase_reconciliation(lots: DataFrame, expenses: DataFrame) -> DataFrame:
    """Purchases that stock lots and their expenses (category 'Stocks') don't hold equally often.

    ``missing`` is the number of lots without an expense, or below 0 that of expenses without a lot.
    """
    key = ["owner", "date", "stock_name", "amount"]
    bought = lots.select("owner", F.col("purchase_date").alias("date"), "stock_name", lot_cost(F.col("quantity"), F.col("purchase_price")).alias("amount"),
                         F.lit(1).alias("lot"), F.lit(0).alias("booking"))
    booked = expenses.where("category = 'Stocks'").select(
        "owner", "date", F.col("description").alias("stock_name"), F.col("amount").cast(SUM_TYPE).alias("amount"), F.lit(0).alias("lot"), F.lit(1).alias("booking"))
    counts = bought.unionByName(booked).groupBy(*key).agg(F.sum("lot").alias("lots"), F.sum("booking").alias("bookings"))
    return counts.where("lots != bookings").withColumn("missing", F.col("lots") - F.col("bookings"))
