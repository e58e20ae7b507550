"""Streaming jobs: micro-batches with a stop and restart end where the batch jobs end."""

import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.orders import cost
from ledgerspark.plans import categorizer_jobs as CJ
from ledgerspark.plans import reference_sql
from ledgerspark.plans import stream_jobs as S
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load
from tests.compare import assert_same, duck


def _split_log(spark, root, name, folder, key):
    """Write the log into two halves of several files each, returning a writer for the second half."""
    log = load(spark, root, name)
    cut = log.approxQuantile(key, [0.5], 0.0)[0] if key != "bar_time" else None
    if key == "bar_time":
        first = log.where(F.col("fetched_at") < F.lit("2024-06-01"))
        second = log.where(F.col("fetched_at") >= F.lit("2024-06-01"))
    else:
        first, second = log.where(F.col(key) <= cut), log.where(F.col(key) > cut)
    first.repartition(3).write.mode("append").parquet(folder)
    return lambda: second.repartition(3).write.mode("append").parquet(folder)


def test_expense_stream_restart_equals_batch(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="entries-"), "expense_entries")
    rest = _split_log(spark, sf001, "expense_entries", folder, "seq")
    first = S.expense_stream_ingest(spark, sf001, source=folder, max_files=1).count()
    rest()
    final = S.expense_stream_ingest(spark, sf001, source=folder, max_files=1)
    batch = CJ.expense_ingest(spark, sf001)
    assert 0 < first < final.count()
    cols = ["seq", "id", "owner", "amount", "date", "category", "description"]
    got = sorted(tuple(r) for r in final.select(*cols).collect())
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert got == want
    # Readers of the published ledger see the stored rows and those of all batches.
    published = versions.read_published(spark, S.stream_root(spark, "expense_ingest", folder), "expenses")
    stored = load(spark, sf001, "expenses")
    assert published.columns == stored.columns
    assert published.exceptAll(stored.unionByName(batch.select(*stored.columns))).count() == 0
    assert published.count() == stored.count() + batch.count()


def test_cap_alerts_restart_match_reference_sql(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="entries-"), "expense_entries")
    rest = _split_log(spark, sf001, "expense_entries", folder, "seq")
    S.daily_spend_cap_alerts(spark, sf001, source=folder, max_files=2).count()
    rest()
    alerts = S.daily_spend_cap_alerts(spark, sf001, source=folder, max_files=2)
    assert_same(alerts, reference_sql("daily_spend_cap_alerts"), sf001)


def test_live_quotes_restart_match_reference_sql(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="bars-"), "price_bars")
    rest = _split_log(spark, sf001, "price_bars", folder, "bar_time")
    S.live_quote_refresh(spark, sf001, source=folder, max_files=1).count()
    rest()
    assert_same(S.live_quote_refresh(spark, sf001, source=folder, max_files=1),
                reference_sql("live_quote_refresh"), sf001)


def _replay_posts(root):
    """Apply the form posts one by one to plain Python rows."""
    con = duck(root)
    rows = lambda name, columns: [list(r) for r in con.execute(f"SELECT {columns} FROM {name}").fetchall()]
    users = {u: (n, e) for u, n, e in rows("users", "username, name, email")}
    tables = {"income": rows("income", "id, owner, amount, source, date, description"), "sources": rows("sources", "id, owner, name"),
              "goals": rows("goals", "id, owner, goal_amount, saved_amount, description"),
              "stock_purchases": rows("stock_purchases", "id, owner, stock_symbol, quantity, sold, sell_price")}
    spent = rows("expenses", "id, owner, amount")
    first = {name: max((r[0] for r in t), default=0) for name, t in tables.items()}
    quotes = sorted((q for q in con.execute(reference_sql("company_quotes")).fetchall() if q[3]), key=lambda q: (q[3], q[0]))[:5]
    posts = con.execute("""SELECT DISTINCT ON (seq) seq, CAST(timezone('UTC', submitted_at) AS DATE), form, username, income_id,
                           goal_serial, lot_id, payload FROM form_posts ORDER BY seq""").fetchall()
    for seq, day, form, user, income_id, serial, lot, payload in posts:
        p = defaultdict(lambda: None, payload or {})
        add = lambda name, *values: tables[name].append([first[name] + seq, user, *values])
        own = lambda name: [r for r in tables[name] if r[1] == user and user is not None]
        if form == "signup" and user and p["name"] and p["email"] and user not in users:
            users[user] = (p["name"], p["email"])
        elif form == "profile_update" and user in users and p["new_username"] is not None \
                and (p["new_username"] == user or p["new_username"] not in users):
            del users[user]
            users[p["new_username"]] = (p["name"], p["email"])
            for row in [*spent, *(r for t in tables.values() for r in t)]:
                row[1] = p["new_username"] if row[1] == user else row[1]
        elif form == "source_add" and (p["name"] or "").strip():
            add("sources", p["name"])
        elif form == "income_add" and p["amount"] is not None and p["amount"] >= 0 and p["date"] and p["date"] <= day \
                and p["source"] is not None and p["source"] in [r[2] for r in own("sources")]:
            add("income", p["amount"], p["source"], p["date"], p["description"])
        elif form == "income_edit":
            for row in tables["income"]:
                row[2:] = [p[c] for c in ("amount", "source", "date", "description")] if row[0] == income_id else row[2:]
        elif form == "goal_add" and (p["goal_amount"] or 0) > 0 and (p["description"] or "").strip():
            add("goals", p["goal_amount"], Decimal(0), p["description"])
        elif form == "goal_saved":
            goals = sorted(own("goals"))
            if serial and 1 <= serial <= len(goals) and p["saved_amount"] is not None and 0 <= p["saved_amount"] <= goals[serial - 1][2]:
                goals[serial - 1][3] = p["saved_amount"]
        elif form == "stock_sell":
            for row in tables["stock_purchases"]:
                row[4:] = [True, p["price"]] if row[0] == lot else row[4:]
        elif form == "stock_buy" and (p["quantity"] or 0) >= 1:
            left = sum(r[2] or 0 for r in own("income")) - sum(r[2] or 0 for r in spent if r[1] == user and user is not None)
            match = [q for q in quotes if q[1] == p["symbol"] and 0 < left and q[3] <= left]
            if match:
                add("stock_purchases", p["symbol"], p["quantity"], False, None)
                spent.append([None, user, cost(p["quantity"], match[0][3])])
    return {"users": [[u, *v] for u, v in users.items()], **tables}
