"""Declared schemas of the stored finance tables and the two submission logs.

Tables are always read with these schemas, never inferred.  Money is
``DECIMAL(18,2)`` so that sums do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

USERS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

EXPENSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
])

INCOME = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("source", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("description", T.StringType()),
])

SOURCES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("name", T.StringType()),
])

GOALS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("goal_amount", MONEY),
    T.StructField("saved_amount", MONEY),
    T.StructField("description", T.StringType()),
])

STOCK_PURCHASES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("stock_name", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("purchase_price", T.DoubleType()),
    T.StructField("sold", T.BooleanType()),
    T.StructField("sell_price", T.DoubleType()),
    T.StructField("sell_date", T.DateType()),
])

COMPANIES = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
])

PRICE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_time", T.TimestampType()),
    T.StructField("exchange_zone", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CATEGORY_LABELS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
])

EXPENSE_ENTRIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
])

PAYLOAD = T.StructType([
    T.StructField("amount", MONEY),
    T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("goal_amount", MONEY),
    T.StructField("saved_amount", MONEY),
    T.StructField("symbol", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("new_username", T.StringType()),
    T.StructField("email", T.StringType()),
])

FORM_POSTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("form", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("income_id", T.LongType()),
    T.StructField("lot_id", T.LongType()),
    T.StructField("goal_serial", T.LongType()),
    T.StructField("payload", PAYLOAD),
])

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "expenses": EXPENSES,
    "income": INCOME,
    "sources": SOURCES,
    "goals": GOALS,
    "stock_purchases": STOCK_PURCHASES,
    "companies": COMPANIES,
    "price_bars": PRICE_BARS,
    "category_labels": CATEGORY_LABELS,
    "expense_entries": EXPENSE_ENTRIES,
    "form_posts": FORM_POSTS,
}
