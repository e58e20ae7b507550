"""Sequential submission jobs against a plain-Python replay of the whole log."""

import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerspark.operators import orders
from ledgerspark.plans import change_jobs as C
from ledgerspark.plans import reference_sql
from tests.compare import duck


def _quotes(con):
    rows = con.execute(reference_sql("company_quotes")).fetchall()
    usable = sorted([r for r in rows if r[3] is not None and r[3] != 0], key=lambda r: (r[3], r[0]))
    return usable[:5]


def _replay_buys(root):
    con = duck(root)
    top = _quotes(con)
    remaining = dict(con.execute(
        "SELECT owner, remaining FROM (" + reference_sql("owner_balance") + ")").fetchall())
    posts = con.execute("""SELECT DISTINCT seq, username, payload.symbol, payload.quantity,
                           CAST(timezone('UTC', submitted_at) AS DATE) FROM form_posts WHERE form = 'stock_buy'
                           ORDER BY seq""").fetchall()
    out = {}
    for seq, owner, symbol, qty, day in posts:
        rem = remaining.get(owner, Decimal(0)) if owner is not None else Decimal(0)
        suggested = [q for q in top if q[3] <= rem] if rem > 0 else []
        match = [q for q in suggested if q[1] == symbol]
        if qty is not None and qty >= 1 and match:
            price = match[0][3]
            amount = Decimal(repr(float(qty) * price)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            remaining[owner] = rem - amount
            out[seq] = (owner, symbol, match[0][2], day, qty, price, amount)
    return out


def test_rounds_equal_the_scan_for_a_busy_holder(spark):
    """Made-up buys of two holders, one with most of them, at five prices and dwindling savings."""
    numbers = random.Random(6)
    prices = [3.5, 10.0, 10.005, 250.0, 990.0]
    rows = [(numbers.choice(["house"] * 9 + ["b"]), seq, numbers.randint(1, 3), numbers.choice(prices)) for seq in range(3000)]
    start = {"house": Decimal("60000.00"), "b": Decimal("1200.01")}
    events = spark.createDataFrame([(o, s, q, p, start[o]) for o, s, q, p in rows], "owner string, seq bigint, quantity bigint, price double, remaining decimal(38,2)")
    got = {r.seq: r.expense_amount for r in orders.affordable_buys(events).collect()}
    want, left = {}, dict(start)
    for owner, seq, quantity, price in rows:
        if Decimal(repr(price)) <= left[owner]:
            want[seq] = orders.cost(quantity, price)
            left[owner] -= want[seq]
    assert got == want and 0 < len(want) < 3000


def _replay_renames(root):
    con = duck(root)
    users = con.execute("SELECT username, name, email FROM users").fetchall()
    posts = con.execute("""SELECT DISTINCT seq, username, payload.new_username, payload.name, payload.email
                           FROM form_posts WHERE form = 'profile_update' ORDER BY seq""").fetchall()
    holder = {u: u for u, _, _ in users}
    state = {u: (u, n, e) for u, n, e in users}
    for _, old, new, name, email in posts:
        if old in holder and new is not None and (new == old or new not in holder):
            key = holder.pop(old)
            holder[new] = key
            state[key] = (new, name, email)
    return {k: v for k, v in state.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_update_matches_replay(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = _replay_renames(root)
    got = {r["previous_username"]: (r["username"], r["name"], r["email"])
           for r in C.user_profile_update(spark, root).collect()}
    assert got == want
    finals = [v[0] for v in got.values()]
    assert len(finals) == len(set(finals))


def test_rename_chain(spark):
    from ledgerspark.operators.renames import profile_updates
    # Made-up holders: a -> b, then c takes the freed name a, then b -> a is refused.
    users = spark.createDataFrame([("a", "A", "a@x"), ("c", "C", "c@x")], "username string, name string, email string")
    payload = ("struct<amount:decimal(18,2),date:date,source:string,description:string,name:string,"
               "goal_amount:decimal(18,2),saved_amount:decimal(18,2),symbol:string,quantity:bigint,price:double,"
               "new_username:string,email:string>")
    rows = [(1, "a", "b"), (2, "c", "a"), (3, "b", "a"), (4, "zz", "q")]
    posts = spark.createDataFrame(
        [(s, u, (None, None, None, None, u.upper(), None, None, None, None, None, n, None)) for s, u, n in rows],
        f"seq bigint, username string, payload {payload}")
    final, outcomes = profile_updates(users, posts)
    got = {r["previous_username"]: r["username"] for r in final.collect()}
    assert got == {"a": "b", "c": "a"}
    reasons = {r["seq"]: r["reject_reason"] for r in outcomes.collect()}
    assert reasons == {1: None, 2: None, 3: "username_taken", 4: "unknown_user"}
