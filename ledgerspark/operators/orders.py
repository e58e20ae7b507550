"""Stock purchases from buy posts, each holder's posts applied in seq order.

A buy is accepted when its quantity is at least 1 and its symbol is among
the holder's current suggestions: the k cheapest usable quotes whose one
share fits the holder's remaining savings.  An owner's suggestions are a
prefix of one global price order, so only the global k cheapest quotes can
ever match; they travel as a k-element array (size bounded by k).

Accepting a buy books an expense of ``quantity * price`` (to cents), which
lowers the savings that later buys of the same holder see.  That budget is
the only sequential part: every post is checked statically first, and only
candidates (quantity >= 1, symbol among the k cheapest) reach it, as a few
numbers each.

Savings never rise while a holder only buys.  So running totals find the first
buy that a holder can't afford, and that price stays out of reach from then on;
the totals of what is left find the next one, after at most k rounds.  Running
totals split over tasks, however many buys a holder has.  Where money comes in
between the buys, or a quote is negative, savings can rise: then the buys are
replayed by a scan over partitions clustered by holder and sorted by seq, which
reads a holder's buys as a stream.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import utc_date
from ledgerspark.operators.market import cheapest
from ledgerspark.operators.ranking import totals_before

CENT = Decimal("0.01")
LARGEST = Decimal(10) ** 16 - 1


def cost(quantity: int, price: float) -> Decimal | None:
    """quantity * price rounded half-up to cents, from the shortest decimal of the double.

    None if the ledger's amounts can't hold it.
    """
    exact = Decimal(repr(float(quantity) * float(price)))
    return exact.quantize(CENT, rounding=ROUND_HALF_UP) if abs(exact) < LARGEST else None


def _budget_scan(batches):
    """Replay buys in (owner, seq) order, one Arrow batch at a time.

    Rows arrive clustered by owner and sorted by seq within the partition; a
    holder's remaining budget is carried across batches, so memory does not
    grow with the number of a holder's buys.
    """
    owner, remaining = None, Decimal(0)
    for pdf in batches:
        out_seq, out_ok, out_amount = [], [], []
        for o, seq, qty, price, start, deposit in zip(pdf["owner"], pdf["seq"], pdf["quantity"], pdf["price"],
                                                      pdf["remaining"], pdf["deposit"]):
            if o != owner:
                owner, remaining = o, Decimal(start) if start is not None else Decimal(0)
            if deposit:
                remaining += Decimal(deposit)
            elif remaining > 0 and Decimal(repr(float(price))) <= remaining:
                amount = cost(qty, price)
                remaining -= amount or 0
                out_seq.append(int(seq))
                out_ok.append(True)
                out_amount.append(amount)
            else:
                out_seq.append(int(seq))
                out_ok.append(False)
                out_amount.append(None)
        yield pd.DataFrame({"seq": out_seq, "accepted": out_ok, "expense_amount": out_amount},
                           columns=["seq", "accepted", "expense_amount"])


def _priced(price: pa.Array, quantity: pa.Array) -> pa.Array:
    """The least savings in cents that a share's price needs, and the cost of the buy."""
    exact = [Decimal(repr(p)) for p in price.to_pylist()]
    needed = [p.quantize(CENT, rounding=ROUND_CEILING) if abs(p) < LARGEST else None for p in exact]
    amount = [cost(q, float(p)) for q, p in zip(quantity.to_pylist(), price.to_pylist())]
    kind = pa.decimal128(18, 2)
    return pa.StructArray.from_arrays([pa.array(needed, kind), pa.array(amount, kind)], names=["needed", "amount"])


def affordable_buys(events: DataFrame) -> DataFrame:
    """``seq, accepted, expense_amount`` of the buys that their holder can afford in turn.

    ``events``: owner, seq, quantity, a positive price, and the holder's ``remaining`` before all of them.
    """
    priced = F.arrow_udf(_priced, "needed decimal(18,2), amount decimal(18,2)")
    waiting = (events.withColumn("_p", priced("price", "quantity")).where("_p.needed IS NOT NULL")
               .select("owner", "seq", "remaining", "_p.needed", "_p.amount", F.coalesce("_p.amount", F.lit(0).cast("decimal(18,2)")).alias("cost")))
    accepted = None
    while accepted is None or not waiting.isEmpty():
        run = totals_before(waiting, ["owner"], ["seq"], "cost", "_spent").withColumn("_left", (F.col("remaining") - F.col("_spent")).cast("decimal(38,2)"))
        stops = run.where("needed > _left").groupBy("owner").agg(F.min_by(F.struct("seq", "needed", "_left"), "seq").alias("_stop"))
        judged = run.join(stops, "owner", "left")
        bought = judged.where("_stop IS NULL OR seq < _stop.seq").select("seq", F.lit(True).alias("accepted"), F.col("amount").alias("expense_amount"))
        accepted = bought if accepted is None else accepted.unionByName(bought)
        waiting = judged.where("seq > _stop.seq AND needed < _stop.needed").select(
            "owner", "seq", F.col("_stop._left").alias("remaining"), "needed", "amount", "cost")
    return accepted


def buys(buy_posts: DataFrame, balances: DataFrame, quotes: DataFrame, k: int = 5,
         deposits: DataFrame | None = None) -> DataFrame:
    """Every buy post with ``reject_reason`` and, when accepted, the lot fields.

    ``buy_posts``: one copy of each stock_buy post; ``balances``: owner and
    remaining; ``quotes``: company quotes (position, symbol, company_name,
    price); ``deposits``: owner, seq and amount of money that comes in (or, if
    negative, is taken back) between the buys.
    """
    posts = buy_posts.select("seq", F.col("username").alias("owner"), F.col("payload.symbol").alias("symbol"),
                             F.col("payload.quantity").alias("quantity"),
                             utc_date(F.col("submitted_at")).alias("purchase_date"))
    with_top = posts.withColumn("_top", cheapest(quotes, k))
    match = F.filter(F.col("_top"), lambda q: q["symbol"] == F.col("symbol"))
    cand = with_top.select("*", F.try_element_at(match, F.lit(1)).alias("_m")).drop("_top")
    cand = cand.select("seq", "owner", "symbol", "quantity", "purchase_date",
                       F.col("_m.price").alias("price"), F.col("_m.company_name").alias("stock_name"))
    static_ok = F.coalesce(F.col("quantity") >= 1, F.lit(False)) & F.col("price").isNotNull() \
        & F.col("owner").isNotNull()
    events = cand.where(static_ok).select("owner", "seq", "quantity", "price", F.lit("").alias("deposit"))
    if deposits is not None:
        events = events.unionByName(deposits.join(events.select("owner").distinct(), "owner", "left_semi").select(
            "owner", "seq", F.lit(0).cast("bigint").alias("quantity"), F.lit(0.0).alias("price"),
            F.col("amount").cast("string").alias("deposit")))
    funded = events.join(balances.select("owner", "remaining"), "owner", "left").withColumn(
        "remaining", F.coalesce("remaining", F.lit(0).cast("decimal(38,2)")))
    if deposits is None and events.where("price < 0").isEmpty():
        decided = affordable_buys(funded)
    else:
        decided = (funded.select("owner", "seq", "quantity", "price", "deposit", F.col("remaining").cast("string").alias("remaining"))
                   .repartition("owner").sortWithinPartitions("owner", "seq")
                   .mapInPandas(_budget_scan, "seq bigint, accepted boolean, expense_amount decimal(18,2)"))
    j = cand.join(decided, "seq", "left")
    reason = (F.when(~F.coalesce(F.col("quantity") >= 1, F.lit(False)), "bad_quantity")
              .when(F.col("accepted") & F.col("expense_amount").isNull(), "amount_too_large")
              .when(F.col("price").isNull() | ~F.coalesce(F.col("accepted"), F.lit(False)), "not_suggested"))
    return j.withColumn("reject_reason", reason).select(
        "seq", "owner", F.col("symbol").alias("stock_symbol"), "stock_name", "purchase_date", "quantity",
        F.col("price").alias("purchase_price"), "expense_amount", "reject_reason")
