"""The whole form-post log applied as a stream to the holders' tables.

Each micro-batch of posts (one copy per seq, deduplicated in streaming state)
is applied to the newest published tables, and the tables it changed are
published as the next version, named after the batch so that a replayed
batch rewrites its own version.

The result is that of applying the posts one by one in seq order, however they
fall into batches.  Signups and renames are replayed first; they tell under
which name everything ends that was posted under any name at any time, so all
other posts and rows can be brought to their final names at once.  What a post
may see of the batch's other posts is then a comparison of seqs: a new row's
id is the largest id of the first tables plus its seq.  If a holder takes a name
under which others had posted without being registered, the rows of both count
as one holder's from the start of that batch.

Stock-buy expenses are kept as an appended-rows table, and the stored expenses
as one total per owner, so the stream never rewrites the large expense table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators import changes as C
from ledgerspark.operators import validate as V
from ledgerspark.operators.ledger import with_serial
from ledgerspark.operators.orders import buys
from ledgerspark.operators.renames import carried, replay_names
from ledgerspark.sources import versions

OWNED = ["income", "sources", "goals", "stock_purchases", "expenses_added", "spent"]
TABLES = ["users", *OWNED]
INCOME_FIELDS = ["amount", "source", "date", "description"]


def _accepted(checked: DataFrame, first_id: int, **columns: Column) -> DataFrame:
    """New rows of the valid posts, with their ids."""
    return checked.where(F.col("reject_reason").isNull()).select(
        "seq", (F.lit(first_id) + F.col("seq")).alias("id"), F.col("username").alias("owner"),
        *[value.alias(name) for name, value in columns.items()])


def _after(row_id: str, first_id: int) -> Column:
    """Whether a post came after the row it names was added."""
    return (F.col(row_id) <= first_id) | (F.col("seq") > F.col(row_id) - first_id)


def _income_changes(edits: DataFrame, income: DataFrame) -> DataFrame:
    """``owner, seq, amount``: by how much each edit changes its owner's income."""
    rows = income.select(F.col("id").alias("income_id"), "owner", F.col("amount").alias("_first"))
    earlier = F.lag(F.struct("amount")).over(Window.partitionBy("income_id").orderBy("seq"))
    before = F.when(earlier.isNull(), F.col("_first")).otherwise(earlier["amount"])
    zero = F.lit(0).cast("decimal(18,2)")
    return edits.join(rows, "income_id").select("owner", "seq", (F.coalesce("amount", zero) - F.coalesce(before, zero)).alias("amount"))


def apply_batch(t: dict[str, DataFrame], posts: DataFrame, first_ids: dict[str, int],
                quotes: DataFrame) -> tuple[dict[str, DataFrame], set[str]]:
    """Apply one batch of form posts; returns the tables and the names changed."""
    t = dict(t)
    changed: set[str] = set()
    forms = {r["form"] for r in posts.select("form").distinct().collect()}

    def of(form: str) -> DataFrame:
        return posts.where(F.col("form") == form)

    if forms & {"signup", "profile_update"}:
        signups = of("signup").where(V.complete_signup()).select("seq", "username", "payload.name", "payload.email")
        replayed, untouched = replay_names(t["users"], of("profile_update"), signups)
        replayed = replayed.checkpoint()
        users = ["username", "name", "email"]
        t["users"] = replayed.where(F.col("kind") == "user").select(*users).unionByName(untouched.select(*users))
        moves = replayed.where(F.col("kind") == "move")
        posts = carried(posts, moves, "username", "seq").checkpoint()
        for name in OWNED:
            t[name] = carried(t[name], moves)
        changed.update(TABLES)

    registered, earned = t["sources"], t["income"]
    deposits = []
    if "source_add" in forms:
        rows = _accepted(V.source_adds(posts), first_ids["sources"], name=F.col("payload.name"))
        t["sources"] = C.append(t["sources"], rows)
        changed.add("sources")
    if "income_add" in forms:
        rows = _accepted(V.income_adds(posts, registered), first_ids["income"],
                         **{c: F.col(f"payload.{c}") for c in INCOME_FIELDS}).checkpoint()
        t["income"] = C.append(t["income"], rows)
        deposits.append(rows.select("owner", "seq", "amount"))
        changed.add("income")
    if "income_edit" in forms:
        edits = of("income_edit").select("seq", "income_id", "payload.*").where(_after("income_id", first_ids["income"]))
        deposits.append(_income_changes(edits, t["income"]))
        t["income"] = C.patch(t["income"], C.last_per_key(edits, "income_id", INCOME_FIELDS), "income_id",
                              {c: c for c in INCOME_FIELDS})
        changed.add("income")
    if "goal_add" in forms:
        rows = _accepted(V.goal_adds(posts), first_ids["goals"], goal_amount=F.col("payload.goal_amount"),
                         saved_amount=F.lit(0).cast("decimal(18,2)"), description=F.col("payload.description"))
        t["goals"] = C.append(t["goals"], rows)
        changed.add("goals")
    if "goal_saved" in forms:
        g = with_serial(t["goals"]).select(F.col("owner").alias("_o"), F.col("sr_no").alias("_sr"),
                                           F.col("id").alias("goal_id"), F.col("goal_amount").alias("_goal"))
        p = of("goal_saved").withColumn("saved", F.col("payload.saved_amount"))
        r = p.join(g, (p["username"] == g["_o"]) & (p["goal_serial"] == g["_sr"])).where(_after("goal_id", first_ids["goals"]))
        valid = r.where((F.col("saved") >= 0) & (F.col("saved") <= F.col("_goal")))
        t["goals"] = C.patch(t["goals"], C.last_per_key(valid, "goal_id", ["saved"]), "goal_id", {"saved_amount": "saved"})
        changed.add("goals")
    if "stock_buy" in forms:
        parts = [earned.select("owner", "amount"), *(t[name].select("owner", -F.col("amount")) for name in ("spent", "expenses_added"))]
        opening = parts[0].union(parts[1]).union(parts[2]).groupBy("owner").agg(F.sum("amount").cast("decimal(38,2)").alias("remaining"))
        money = deposits[0] if deposits else None
        for more in deposits[1:]:
            money = money.unionByName(more)
        decided = buys(of("stock_buy"), opening, quotes, deposits=money).where(F.col("reject_reason").isNull()).checkpoint()
        lots = decided.select((F.lit(first_ids["stock_purchases"]) + F.col("seq")).alias("id"), "owner", "stock_symbol", "stock_name",
                              "purchase_date", "quantity", "purchase_price", F.lit(False).alias("sold"),
                              F.lit(None).cast("double").alias("sell_price"), F.lit(None).cast("date").alias("sell_date"))
        t["stock_purchases"] = C.append(t["stock_purchases"], lots)
        added = decided.select((F.lit(first_ids["expenses"]) + F.col("seq")).alias("id"), "owner",
                               F.col("expense_amount").alias("amount"), F.col("purchase_date").alias("date"),
                               F.lit("Stocks").alias("category"), F.col("stock_name").alias("description"))
        t["expenses_added"] = C.append(t["expenses_added"], added)
        changed.update(["stock_purchases", "expenses_added"])
    if "stock_sell" in forms:
        sales = of("stock_sell").select("seq", "lot_id", "payload.price", "payload.date").where(
            _after("lot_id", first_ids["stock_purchases"]))
        t["stock_purchases"] = C.patch(t["stock_purchases"], C.last_per_key(sales, "lot_id", ["price", "date"]), "lot_id",
                                       {"sell_price": "price", "sell_date": "date"}, extra={"sold": F.lit(True)})
        changed.add("stock_purchases")
    return t, changed


def apply_stream(spark: SparkSession, posts_stream: DataFrame, initial: dict[str, DataFrame],
                 stored_expenses: DataFrame, quotes: DataFrame, out: str, checkpoint: str) -> dict[str, DataFrame]:
    """Run the form-post stream until drained; return the newest tables."""
    spent = stored_expenses.groupBy("owner").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    initial = {**initial, "spent": spent, "expenses_added": stored_expenses.limit(0)}
    first_ids = {name: table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for name, table in
                 {**initial, "expenses": stored_expenses}.items() if "id" in table.columns}

    def current(name: str, before: str | None = None) -> DataFrame:
        v = versions.latest_version(spark, out, before=before, table=name)
        return versions.read_published(spark, out, name, v) if v else initial[name]

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:020d}"
        posts = batch.checkpoint()
        tables = {name: current(name, version) for name in TABLES}
        new, changed = apply_batch(tables, posts, first_ids, quotes)
        if changed:
            versions.publish(spark, out, {n: new[n] for n in sorted(changed)}, version=version, replace=True)

    q = (posts_stream.dropDuplicates(["seq"]).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return {name: current(name) for name in TABLES}
