"""Profile updates that may rename holders, applied one by one in seq order.

A post applies when some user holds its ``username`` at that moment and its
new username is present and either unchanged or held by nobody.  Whether a
post applies depends only on the usernames it names, so posts and users are
split into independent groups: the connected components of the graph whose
nodes are usernames and whose edges join each post's old and new name.
Components are found with iterative min-label propagation plus pointer
jumping (joins and an aggregate per round, lineage cut by checkpoints), so
the rounds grow with the logarithm of the longest rename chain; each
component's users and
posts then lie together in seq order, and the replay reads them as a stream.  It
remembers who holds which name, so its memory grows with a component's users but
not with their posts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import work_root

REPLAY_SCHEMA = ("kind string, seq bigint, previous_username string, username string, name string, "
                 "email string, reject_reason string, since bigint, account string")
START = -(2 ** 63)


def components(edges: DataFrame) -> DataFrame:
    """``node, comp``: the smallest node name of each node's component.

    Each round takes, for every node, the smallest label among itself and
    its neighbours, then jumps once through the label's own label (so chains
    shrink geometrically).  The labels are checkpointed every round; the loop
    ends when a round changes nothing.
    """
    work_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("comp")) \
        .withColumnRenamed("a", "node").checkpoint()
    while True:
        nb = both.join(labels.withColumnsRenamed({"node": "b", "comp": "cb"}), "b") \
            .groupBy("a").agg(F.min("cb").alias("m")).withColumnRenamed("a", "node")
        step = labels.join(nb, "node").select("node", F.least("comp", "m").alias("comp"))
        parent = step.select(F.col("node").alias("comp"), F.col("comp").alias("pc"))
        new = (step.join(parent, "comp", "left")
               .select("node", F.least("comp", F.coalesce("pc", "comp")).alias("comp"))).checkpoint()
        changed = new.join(labels.withColumnRenamed("comp", "old"), "node").where(F.col("comp") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels


class _Accounts:
    """Who holds which username in one component, as posts come in."""

    def __init__(self):
        self.holder: dict[str, str] = {}
        self.state: dict[str, tuple[str | None, str, str | None, str | None]] = {}
        self.left: dict[str, int] = {}

    def add(self, account: str, stored: str | None, username: str, name: str | None, email: str | None) -> None:
        if username not in self.holder:
            self.holder[username] = account
            self.state[account] = (stored, username, name, email)

    def update(self, seq: int, old: str, new: str | None, name: str | None, email: str | None, never_free: bool) -> Iterator[tuple]:
        """The post's outcome, and a move if what is under the old name goes with its account."""
        reason = None
        if old not in self.holder:
            reason = "unknown_user"
        elif new is None:
            reason = "missing_new_username"
        elif never_free or (new != old and new in self.holder):
            reason = "username_taken"
        else:
            account = self.holder.pop(old)
            self.holder[new] = account
            self.state[account] = (self.state[account][0], new, name, email)
            if new != old:
                yield "move", seq, old, None, None, None, None, self.left.get(old, START), account
                self.left[old] = seq
        yield "post", seq, old, new, None, None, reason, None, None

    def users(self) -> Iterator[tuple]:
        for account, (stored, username, name, email) in self.state.items():
            yield "user", 0, stored, username, name, email, None, None, account


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay rows that are sorted by component, users first, then by seq."""
    component, accounts = None, _Accounts()
    fields = [name.split()[0] for name in REPLAY_SCHEMA.split(", ")]
    kinds = [pa.int64() if " bigint" in name else pa.string() for name in REPLAY_SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names=fields)

    for batch in batches:
        out: list[tuple] = []
        for row in batch.to_pylist():
            if row["comp"] != component:
                out += accounts.users()
                component, accounts = row["comp"], _Accounts()
            if row["kind"] == "user":
                accounts.add(f"user {row['username']}", row["username"], row["username"], row["name"], row["email"])
            elif row["kind"] == "signup":
                accounts.add(f"signup {row['seq']}", None, row["username"], row["name"], row["email"])
            else:
                out += accounts.update(row["seq"], row["previous_username"], row["username"], row["name"], row["email"], row["never_free"])
        if out:
            yield batch_of(out)
    if last := list(accounts.users()):
        yield batch_of(last)


def replay_names(users: DataFrame, update_posts: DataFrame, signups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay profile updates, and signups between them, in seq order.

    Returns the replay's rows (``kind`` is user, post or move) and the users
    whom no post concerns.  ``signups`` holds complete signup posts as
    ``seq, username, name, email``; each adds a user if nobody holds the name then.
    A move says that what was put under ``previous_username`` from ``since`` until
    ``seq`` ends under ``username``, the last name of the account that left it.
    """
    p = update_posts.select("seq", F.col("username").alias("old"), F.col("payload.new_username").alias("new"),
                            F.col("payload.name").alias("name"), F.col("payload.email").alias("email"))
    # A name that a user holds and no post ever leaves can't become free, so a
    # post aiming at it links nothing: popular names gather no component.
    left = p.where(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))) \
        .select(F.col("old").alias("username"))
    held = users.select("username").join(left, "username", "left_anti").distinct() \
        .select(F.col("username").alias("new"), F.lit(True).alias("_held"))
    p = p.join(held, "new", "left").withColumn(
        "never_free", F.coalesce(F.col("_held") & (F.col("new") != F.col("old")), F.lit(False))).drop("_held")
    edges = p.where(F.col("old").isNotNull()).select(
        F.col("old").alias("a"), F.when(F.col("never_free") | F.col("new").isNull(), F.col("old"))
        .otherwise(F.col("new")).alias("b")).distinct()
    if signups is not None:
        # While no post leaves a name, only the first claim on it can win.
        claims = signups.join(held.withColumnRenamed("new", "username"), "username", "left_anti")
        again = claims.join(left.distinct(), "username", "left_semi")
        once = claims.join(left.distinct(), "username", "left_anti").groupBy("username").agg(
            F.min("seq").alias("seq"), F.min_by("name", "seq").alias("name"), F.min_by("email", "seq").alias("email"))
        claims = again.unionByName(once)
        edges = edges.union(claims.select("username", "username")).distinct()
    # Posts without a username concern nobody; they never reach a task that replays.
    nameless = p.where(F.col("old").isNull()).select(
        F.lit("post").alias("kind"), "seq", F.lit(None).cast("string").alias("previous_username"), F.col("new").alias("username"),
        *[F.lit(None).cast("string").alias(c) for c in ("name", "email")], F.lit("unknown_user").alias("reject_reason"))
    comp = components(edges)
    touched_users = users.join(comp.withColumnRenamed("node", "username"), "username")
    post_rows = p.join(comp.withColumnRenamed("node", "old"), "old")
    rows = (touched_users.select(F.lit("user").alias("kind"), F.lit(0).cast("bigint").alias("seq"),
                                 F.col("username").alias("previous_username"), "username", "name", "email",
                                 F.lit(False).alias("never_free"), "comp")
            .unionByName(post_rows.select(F.lit("post").alias("kind"), "seq", F.col("old").alias("previous_username"),
                                          F.col("new").alias("username"), "name", "email", "never_free", "comp")))
    if signups is not None:
        rows = rows.unionByName(claims.join(comp.withColumnRenamed("node", "username"), "username").select(
            F.lit("signup").alias("kind"), "seq", F.lit(None).cast("string").alias("previous_username"), "username",
            "name", "email", F.lit(False).alias("never_free"), "comp"))
    untouched = users.join(comp.withColumnRenamed("node", "username"), "username", "left_anti") \
        .select(F.col("username").alias("previous_username"), "username", "name", "email")
    sorted_rows = rows.repartition("comp").sortWithinPartitions("comp", F.col("kind") != "user", "seq")
    replayed = sorted_rows.mapInArrow(_replay, REPLAY_SCHEMA).checkpoint()
    last = replayed.where("kind = 'user'").select("account", "username")
    moves = replayed.where("kind = 'move'").drop("username").join(last, "account")
    result = replayed.where("kind != 'move'").unionByName(moves).drop("account")
    return result.unionByName(nameless, allowMissingColumns=True), untouched


def profile_updates(users: DataFrame, update_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final users with ``previous_username``, and every post with its outcome."""
    replayed, untouched = replay_names(users, update_posts)
    changed = replayed.where(F.col("kind") == "user").select("previous_username", "username", "name", "email")
    final = changed.unionByName(untouched)
    outcomes = replayed.where(F.col("kind") == "post").select(
        "seq", F.col("previous_username").alias("username"), F.col("username").alias("new_username"),
        "reject_reason")
    return final.select("username", "name", "email", "previous_username"), outcomes


def remap_owner(table: DataFrame, final_users: DataFrame) -> DataFrame:
    """Rows of an owned table with ``owner`` moved to the holder's final username."""
    moves = final_users.where(F.col("username") != F.col("previous_username")).select(
        F.col("previous_username").alias("_prev"), F.col("username").alias("_new"))
    j = table.join(moves, table["owner"] == moves["_prev"], "left")
    return j.select(*[F.coalesce("_new", "owner").alias("owner") if c == "owner" else F.col(c)
                      for c in table.columns])


def carried(table: DataFrame, moves: DataFrame, owner: str = "owner", seq: str | None = None) -> DataFrame:
    """``table`` with ``owner`` as it is after all ``moves``.

    A move (``previous_username, since, seq, username``) takes along what was
    put under the previous name from ``since`` until ``seq``.  ``seq`` names the
    table's column that tells when; without it all rows were there at the start.
    """
    m = moves.select(F.col("previous_username").alias("_prev"), F.col("since").alias("_since"), F.col("seq").alias("_until"),
                     F.col("username").alias("_new"))
    at = F.col(seq) if seq else F.lit(START)
    j = table.join(m, (F.col(owner) == F.col("_prev")) & (F.col("_since") <= at) & (at < F.col("_until")), "left")
    return j.select(*[F.coalesce("_new", owner).alias(owner) if c == owner else F.col(c) for c in table.columns])
