"""Submission jobs: validate form posts and merge them into the stored tables.

Each merge job writes the changed tables' next state as a new published
version under the shared work folder (never over its input), quarantines the
rejected submissions with their reason, and returns the job's result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import changes as C
from ledgerspark.operators import validate as V
from ledgerspark.operators.ledger import with_serial
from ledgerspark.plans.params import ENTRY_LIMIT
from ledgerspark.session import work_root
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load, load_or_empty, table_path


def job_root(spark: SparkSession, job: str) -> str:
    return f"{work_root(spark)}/ledgerspark/{job}"


def publish_with_rejects(spark: SparkSession, job: str, tables: dict[str, DataFrame],
                         rejects: dict[str, DataFrame] | None = None, out: str | None = None,
                         appends: dict[str, tuple[list[str], DataFrame]] | None = None) -> str:
    """Publish ``tables`` (rewritten) and ``appends`` (new rows only) as one version of ``job``.

    Rejected rows in ``rejects`` are quarantined beside the version.
    """
    out = out or job_root(spark, job)
    version = versions.new_version()
    for name, df in (rejects or {}).items():
        versions.quarantine(df, out, name, version)
    versions.publish(spark, out, tables, version, appends=appends)
    return version


def appended(root: str, name: str, table: DataFrame, rows: DataFrame) -> dict[str, tuple[list[str], DataFrame]]:
    """Append spec: the stored table at ``root`` plus ``rows`` in its column order."""
    return {name: ([table_path(root, name)], rows.select(*table.columns))}


# ---------------------------------------------------------------- validation

def expense_validation(spark: SparkSession, root: str, limit=ENTRY_LIMIT) -> DataFrame:
    v = V.expense_adds(load(spark, root, "expense_entries"), load(spark, root, "income"), limit)
    return v.select("seq", "owner", "amount", "date", "reject_reason")


def income_validation(spark: SparkSession, root: str) -> DataFrame:
    v = V.income_adds(load(spark, root, "form_posts"), load(spark, root, "sources"))
    return v.select("seq", "username", "reject_reason")


def goal_validation(spark: SparkSession, root: str) -> DataFrame:
    return V.goal_adds(load(spark, root, "form_posts")).select("seq", "username", "reject_reason")


def source_validation(spark: SparkSession, root: str) -> DataFrame:
    return V.source_adds(load(spark, root, "form_posts")).select(
        "seq", "username", F.col("payload.name").alias("name"), "reject_reason")


def signup_validation(spark: SparkSession, root: str) -> DataFrame:
    v = V.signups(load(spark, root, "form_posts"), load(spark, root, "users"))
    return v.select("seq", "username", "reject_reason")


# ------------------------------------------------------------------- patches

def last_expense_edits(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All expense edits with their reject reason, and the last valid one (amount present and >= 0) per id."""
    edits = V.once(load(spark, root, "expense_entries").where(F.col("action") == "edit"))
    edits = edits.withColumn("reject_reason", V.first_failing(
        (F.col("amount").isNull() | (F.col("amount") < 0), "bad_amount")))
    valid = edits.where(F.col("reject_reason").isNull())
    return edits, C.last_per_key(valid, "target_id", C.EXPENSE_FIELDS)


def expense_edit_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply valid expense edits by id."""
    edits, kept = last_expense_edits(spark, root)
    nxt = C.patch(load(spark, root, "expenses"), kept, "target_id", {c: c for c in C.EXPENSE_FIELDS})
    version = publish_with_rejects(spark, "expense_edit_merge", {"expenses": nxt},
                                   {"expense_entries": edits.where(F.col("reject_reason").isNotNull())})
    return versions.read_published(spark, job_root(spark, "expense_edit_merge"), "expenses", version)


def last_income_edits(spark: SparkSession, root: str) -> DataFrame:
    """The last income_edit post per id; nothing is validated."""
    p = V.posts(load(spark, root, "form_posts"), "income_edit")
    return C.last_per_key(p.select("seq", "income_id", "payload.*"), "income_id", C.INCOME_FIELDS)


def income_edit_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply income_edit posts by id."""
    nxt = C.patch(load(spark, root, "income"), last_income_edits(spark, root), "income_id", {c: c for c in C.INCOME_FIELDS})
    version = publish_with_rejects(spark, "income_edit_merge", {"income": nxt})
    return versions.read_published(spark, job_root(spark, "income_edit_merge"), "income", version)


def stock_sell(spark: SparkSession, root: str) -> DataFrame:
    """Mark whole lots sold at the posted price and date (last post per lot)."""
    lots = load(spark, root, "stock_purchases")
    p = V.posts(load(spark, root, "form_posts"), "stock_sell")
    kept = C.last_per_key(p.select("seq", "lot_id", "payload.price", "payload.date"), "lot_id", ["price", "date"])
    nxt = C.patch(lots, kept, "lot_id", {"sell_price": "price", "sell_date": "date"},
                  extra={"sold": F.lit(True)})
    version = publish_with_rejects(spark, "stock_sell", {"stock_purchases": nxt})
    return versions.read_published(spark, job_root(spark, "stock_sell"), "stock_purchases", version)


def resolve_goal_serials(form_posts: DataFrame, goals: DataFrame) -> DataFrame:
    """goal_saved posts with ``goal_id``: the poster's goal with that serial.

    The join is on (owner, serial), so a serial never reaches another
    holder's goal.
    """
    p = V.posts(form_posts, "goal_saved")
    numbered = with_serial(goals).select(F.col("owner").alias("_owner"), F.col("sr_no").alias("_sr"),
                                         F.col("id").alias("goal_id"), F.col("goal_amount").alias("_goal"))
    return p.join(numbered, (p["username"] == numbered["_owner"]) & (p["goal_serial"] == numbered["_sr"]), "left") \
        .drop("_owner", "_sr")


def serial_resolve(spark: SparkSession, root: str) -> DataFrame:
    r = resolve_goal_serials(load(spark, root, "form_posts"), load(spark, root, "goals"))
    return r.select("seq", "username", "goal_serial", "goal_id")


def goal_saved_update(spark: SparkSession, root: str) -> DataFrame:
    """Set saved amounts named by serial, within 0 and the goal amount."""
    goals = load(spark, root, "goals")
    r = resolve_goal_serials(load(spark, root, "form_posts"), goals)
    saved = F.col("payload.saved_amount")
    r = r.withColumn("reject_reason", V.first_failing(
        (F.col("goal_id").isNull(), "unknown_serial"),
        (saved.isNull() | (saved < 0) | (saved > F.col("_goal")), "out_of_range")))
    valid = r.where(F.col("reject_reason").isNull()).select("seq", "goal_id", F.col("payload.saved_amount").alias("saved"))
    kept = C.last_per_key(valid, "goal_id", ["saved"])
    nxt = C.patch(goals, kept, "goal_id", {"saved_amount": "saved"})
    version = publish_with_rejects(spark, "goal_saved_update", {"goals": nxt},
                                   {"form_posts": r.where(F.col("reject_reason").isNotNull()).drop("_goal")})
    return versions.read_published(spark, job_root(spark, "goal_saved_update"), "goals", version)


# ------------------------------------------------------------------- appends

def source_registration(spark: SparkSession, root: str) -> DataFrame:
    sources = load_or_empty(spark, root, "sources")
    v = V.source_adds(load(spark, root, "form_posts"))
    acc = C.with_new_ids(v.where(F.col("reject_reason").isNull())
                         .select("seq", F.col("username").alias("owner"), F.col("payload.name").alias("name")), sources)
    publish_with_rejects(spark, "source_registration", {}, {"form_posts": v.where(F.col("reject_reason").isNotNull())},
                         appends=appended(root, "sources", sources, acc))
    return acc.select("seq", "id", "owner", "name")


def goal_ingest(spark: SparkSession, root: str) -> DataFrame:
    goals = load_or_empty(spark, root, "goals")
    v = V.goal_adds(load(spark, root, "form_posts"))
    acc = v.where(F.col("reject_reason").isNull()).select(
        "seq", F.col("username").alias("owner"), F.col("payload.goal_amount").alias("goal_amount"),
        F.lit(0).cast("decimal(18,2)").alias("saved_amount"), F.col("payload.description").alias("description"))
    acc = C.with_new_ids(acc, goals)
    publish_with_rejects(spark, "goal_ingest", {}, {"form_posts": v.where(F.col("reject_reason").isNotNull())},
                         appends=appended(root, "goals", goals, acc))
    return acc.select("seq", "id", "owner", "goal_amount", "saved_amount", "description")


def accepted_income(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All income_add posts with their reject reason, and the income rows of the accepted ones."""
    v = V.income_adds(load(spark, root, "form_posts"), load(spark, root, "sources"))
    return v, v.where(F.col("reject_reason").isNull()).select(
        "seq", F.col("username").alias("owner"), F.col("payload.amount").alias("amount"),
        F.col("payload.source").alias("source"), F.col("payload.date").alias("date"),
        F.col("payload.description").alias("description"))


def income_ingest(spark: SparkSession, root: str) -> DataFrame:
    work_root(spark)
    income = load(spark, root, "income")
    v, acc = accepted_income(spark, root)
    acc = C.with_new_ids(acc, income).checkpoint()  # the rows that are written are those that are returned
    publish_with_rejects(spark, "income_ingest", {}, {"form_posts": v.where(F.col("reject_reason").isNotNull())},
                         appends=appended(root, "income", income, acc))
    return acc.select("seq", "id", "owner", "amount", "source", "date", "description")


def user_signup(spark: SparkSession, root: str) -> DataFrame:
    users = load(spark, root, "users")
    v = V.signups(load(spark, root, "form_posts"), users)
    acc = v.where(F.col("reject_reason").isNull()).select(
        "seq", "username", F.col("payload.name").alias("name"), F.col("payload.email").alias("email"))
    publish_with_rejects(spark, "user_signup", {}, {"form_posts": v.where(F.col("reject_reason").isNotNull())},
                         appends=appended(root, "users", users, acc))
    return acc


# --------------------------------------------------- sequential submissions

def stock_buy(spark: SparkSession, root: str, as_of=None, k: int = 5) -> DataFrame:
    """Accept buys of suggested stocks; add lots and matching Stocks expenses.

    Both tables' next states are published as one version.
    """
    from ledgerspark.operators.ledger import balances
    from ledgerspark.operators.orders import buys
    from ledgerspark.plans.market_jobs import quotes_of
    from ledgerspark.plans.params import AS_OF

    income, expenses = load(spark, root, "income"), load(spark, root, "expenses")
    lots = load(spark, root, "stock_purchases")
    decided = buys(V.posts(load(spark, root, "form_posts"), "stock_buy"), balances(income, expenses),
                   quotes_of(spark, root, as_of or AS_OF), k)
    out = job_root(spark, "stock_buy")
    version = versions.new_version()
    versions.quarantine(decided.where(F.col("reject_reason").isNotNull()), out, "form_posts", version)
    decided.where(F.col("reject_reason").isNull()).drop("reject_reason").write.parquet(f"{out}/v={version}/accepted")
    accepted = spark.read.parquet(f"{out}/v={version}/accepted")
    new_lots = C.with_new_ids(accepted.select(
        "seq", "owner", "stock_symbol", "stock_name", "purchase_date", "quantity", "purchase_price",
        F.lit(False).alias("sold"), F.lit(None).cast("double").alias("sell_price"),
        F.lit(None).cast("date").alias("sell_date")), lots)
    new_expenses = C.with_new_ids(accepted.select(
        "seq", "owner", F.col("expense_amount").alias("amount"), F.col("purchase_date").alias("date"),
        F.lit("Stocks").alias("category"), F.col("stock_name").alias("description")), expenses)
    versions.publish(spark, out, {}, version, appends={**appended(root, "stock_purchases", lots, new_lots),
                                                       **appended(root, "expenses", expenses, new_expenses)})
    return accepted.select("seq", "owner", "stock_symbol", "stock_name", "purchase_date", "quantity",
                           "purchase_price", "expense_amount")


OWNED_TABLES = ["expenses", "income", "sources", "goals", "stock_purchases"]


def user_profile_update(spark: SparkSession, root: str) -> DataFrame:
    """Apply profile updates in seq order and carry renames into owned tables."""
    from ledgerspark.operators.renames import profile_updates, remap_owner

    users = load(spark, root, "users")
    final, outcomes = profile_updates(users, V.posts(load(spark, root, "form_posts"), "profile_update"))
    out = job_root(spark, "user_profile_update")
    version = versions.new_version()
    final.write.parquet(f"{out}/v={version}/_final_users")
    final = spark.read.parquet(f"{out}/v={version}/_final_users")
    versions.quarantine(outcomes.where(F.col("reject_reason").isNotNull()), out, "form_posts", version)
    tables = {"users": final.select("username", "name", "email")}
    for name in OWNED_TABLES:
        tables[name] = remap_owner(load(spark, root, name), final)
    versions.publish(spark, out, tables, version)
    return final
