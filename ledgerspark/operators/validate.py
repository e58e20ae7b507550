"""Validation of form submissions.

Each validator returns its input rows plus ``reject_reason``: the first rule
that fails, or NULL for a valid row.  Submission logs can deliver a row more
than once; ``once`` keeps one copy per ``seq`` (copies are identical).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import utc_date
from ledgerspark.functions.text import has_content, non_empty


def once(log: DataFrame) -> DataFrame:
    """One row per ``seq`` of a submission log."""
    return log.dropDuplicates(["seq"])


def first_failing(*rules: tuple[Column, str]) -> Column:
    """``reject_reason`` from ordered (failed, reason) pairs."""
    expr = None
    for failed, reason in rules:
        cond = F.coalesce(failed, F.lit(True))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def posts(form_posts: DataFrame, form: str) -> DataFrame:
    """One copy of each form post of kind ``form``."""
    return once(form_posts.where(F.col("form") == form))


def owners_with_income(income: DataFrame) -> DataFrame:
    return income.where(F.col("owner").isNotNull()).select("owner").distinct().withColumn("_has_income", F.lit(True))


def expense_adds(entries: DataFrame, income: DataFrame, limit="1000.00", dedupe: bool = True) -> DataFrame:
    """Expense add submissions with the first failing rule.

    Rules: the owner has an income row; amount > 0 and description neither
    NULL nor ''; amount <= limit; date present and not after the UTC date of
    submission.  ``dedupe=False`` skips the per-seq dedupe for inputs that
    are already unique (e.g. a stream deduplicated upstream).
    """
    adds = entries.where(F.col("action") == "add")
    adds = once(adds) if dedupe else adds
    j = adds.join(owners_with_income(income), "owner", "left")
    lim = F.lit(limit).cast("decimal(18,2)")
    amount, desc = F.col("amount"), F.col("description")
    reason = first_failing(
        (F.col("_has_income").isNull(), "no_income"),
        (amount.isNull() | (amount <= 0) | ~non_empty(desc), "required"),
        (amount > lim, "over_limit"),
        (F.col("date").isNull() | (F.col("date") > utc_date(F.col("submitted_at"))), "bad_date"),
    )
    return j.withColumn("reject_reason", reason).drop("_has_income")


def registered_sources(sources: DataFrame, form_posts: DataFrame) -> DataFrame:
    """``owner, name, since``: the first seq from which a name is registered.

    Stored sources count from the start (``since`` = minimum long); a
    ``source_add`` post counts for posts with a larger seq when its name has
    a non-whitespace character.
    """
    stored = sources.where(F.col("owner").isNotNull() & F.col("name").isNotNull()) \
        .select("owner", "name", F.lit(-(2 ** 63)).cast("bigint").alias("since"))
    added = posts(form_posts, "source_add").where(has_content(F.col("payload.name"))) \
        .select(F.col("username").alias("owner"), F.col("payload.name").alias("name"), F.col("seq").alias("since"))
    return stored.unionByName(added).groupBy("owner", "name").agg(F.min("since").alias("since"))


def income_adds(form_posts: DataFrame, sources: DataFrame) -> DataFrame:
    """income_add posts with the first failing rule (amount, date, source)."""
    p = posts(form_posts, "income_add")
    reg = registered_sources(sources, form_posts).withColumnsRenamed({"owner": "_o", "name": "_n"})
    j = p.join(reg, (p["username"] == reg["_o"]) & (p["payload.source"] == reg["_n"]), "left")
    amount = F.col("payload.amount")
    reason = first_failing(
        (amount.isNull() | (amount < 0), "bad_amount"),
        (F.col("payload.date").isNull() | (F.col("payload.date") > utc_date(F.col("submitted_at"))), "bad_date"),
        (F.col("since").isNull() | (F.col("since") >= F.col("seq")), "unregistered_source"),
    )
    return j.withColumn("reject_reason", reason).drop("_o", "_n", "since")


def goal_adds(form_posts: DataFrame) -> DataFrame:
    """goal_add posts: goal amount > 0, then a description with content."""
    p = posts(form_posts, "goal_add")
    ga = F.col("payload.goal_amount")
    reason = first_failing(
        (ga.isNull() | (ga <= 0), "bad_goal_amount"),
        (~has_content(F.col("payload.description")), "blank_description"),
    )
    return p.withColumn("reject_reason", reason)


def source_adds(form_posts: DataFrame) -> DataFrame:
    """source_add posts: the name must contain a non-whitespace character."""
    p = posts(form_posts, "source_add")
    return p.withColumn("reject_reason", first_failing((~has_content(F.col("payload.name")), "blank_name")))


def complete_signup() -> Column:
    """Whether a signup post has all required fields."""
    return non_empty(F.col("username")) & non_empty(F.col("payload.name")) & non_empty(F.col("payload.email"))


def signups(form_posts: DataFrame, users: DataFrame) -> DataFrame:
    """signup posts: required fields, then a username not yet taken.

    A username is taken when ``users`` holds it or an earlier signup that
    passed the required-field rule asked for it; the first claim wins.  Only
    complete signups meet the claims, which are one row per username, so
    neither a popular name nor a missing one gathers its posts in one task.
    """
    p = posts(form_posts, "signup").withColumn("_complete", complete_signup())
    claims = p.where("_complete").groupBy("username").agg(F.min("seq").alias("_first"))
    held = users.select("username").distinct().withColumn("_held", F.lit(True))
    claims = claims.join(held, "username", "left").withColumnRenamed("username", "_name")
    j = p.join(claims, F.when(F.col("_complete"), F.col("username")) == F.col("_name"), "left")
    reason = first_failing(
        (~F.col("_complete"), "required"),
        (F.col("_held").isNotNull() | (F.col("seq") > F.col("_first")), "username_taken"),
    )
    return j.withColumn("reject_reason", reason).drop("_complete", "_first", "_held", "_name")
