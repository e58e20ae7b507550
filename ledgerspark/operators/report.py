"""Per-holder financial report as ordered text sections.

Sections, numbered from 1: header, summary, income, expenses, health,
outlook (only when the holder has both an income and an expense forecast),
then five action items, one quoting the savings rate.  Every part is a
per-owner aggregate joined on ``owner``; the per-owner lists of sources and
categories are short (one entry per name) and are sorted by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import grouped_money


def _money(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(grouped_money(c, 2), F.lit(" INR")), F.lit("n/a"))


def _pct(c: str | Column, digits: int = 1) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.format_number(c, digits), F.lit("%"))


def _side_text(shares: DataFrame, top: DataFrame, kind: str, label: str) -> DataFrame:
    """One text per owner: the top name, then each name's amount and share."""
    s = shares.where(F.col("type") == kind)
    lists = s.groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("category", "amount", "pct"))).alias("l"))
    t = top.where(F.col("type") == kind).select("owner", "top", F.col("amount").alias("t_amount"),
                                                F.col("pct").alias("t_pct"))
    j = t.join(lists, "owner", "left")
    items = F.transform(F.coalesce(F.col("l"), F.array().cast(lists.schema["l"].dataType)),
                        lambda x: F.concat(F.coalesce(x["category"], F.lit("n/a")), F.lit(": "), _money(x["amount"]), F.lit(" ("),
                                           F.coalesce(_pct(x["pct"]), F.lit("n/a")), F.lit(")")))
    head = F.when(F.col("top") == "N/A", F.lit(f"No {label} in the period."))\
        .otherwise(F.concat(F.lit(f"Top {label}: "), F.col("top"), F.lit(" with "), _money("t_amount"),
                            F.lit(" ("), F.coalesce(_pct("t_pct"), F.lit("n/a")), F.lit(").")))
    body = F.array_join(items, "; ")
    return j.select("owner", F.when(F.size(items) > 0, F.concat(head, F.lit(" "), body)).otherwise(head)
                    .alias(f"{kind.lower()}_text"),
                    F.col("top").alias(f"{kind.lower()}_top"), F.col("t_amount").alias(f"{kind.lower()}_top_amount"))


def build_reports(summary: DataFrame, shares: DataFrame, top: DataFrame, averages: DataFrame,
                  ratio: DataFrame, outlook: DataFrame) -> DataFrame:
    """``owner, section_no, section, text`` rows for every owner in ``summary``.

    ``summary``: health summary (owner, start, end, totals, savings rate,
    tier); ``shares``/``top``: category shares and tops; ``averages``:
    monthly averages; ``ratio``: expense-ratio tiers; ``outlook``: one row
    per owner with both forecasts (summaries and advice), possibly empty.
    """
    inc = _side_text(shares, top, "Income", "income source")
    exp = _side_text(shares, top, "Expense", "expense category")
    j = (summary.join(inc, "owner", "left").join(exp, "owner", "left").join(averages, "owner", "left")
         .join(ratio.select("owner", "ratio", F.col("tier").alias("ratio_tier")), "owner", "left")
         .join(outlook, "owner", "left"))
    header = F.concat(F.lit("Financial report for "), F.col("owner"), F.lit(", "), F.col("start").cast("string"),
                      F.lit(" to "), F.col("end").cast("string"), F.lit("."))
    summ = F.concat(F.lit("Income "), _money("total_income"), F.lit(", expenses "), _money("total_expense"),
                    F.lit(", net balance "), _money("net_balance"), F.lit(", savings rate "),
                    _pct("savings_rate"), F.lit(" ("), F.col("tier"), F.lit(")."))
    health = F.concat(F.lit("Per 30 days: income "), _money("monthly_income"), F.lit(", expenses "),
                      _money("monthly_expense"), F.lit(", savings "), _money("monthly_savings"),
                      F.lit(". Expense ratio "), F.format_number("ratio", 2), F.lit(" ("), F.col("ratio_tier"),
                      F.lit(")."))
    outlook_text = F.when(F.col("exp_last").isNotNull(), F.concat(
        F.lit("30-day outlook: expenses "), _money("exp_last"), F.lit(" ("), F.col("exp_trend"),
        F.lit("), income "), _money("inc_last"), F.lit(" ("), F.col("inc_trend"), F.lit(")."),
        F.when(F.col("expenses_outpace"), F.lit(" Expenses are rising while income is not.")).otherwise(F.lit("")),
        F.when(F.col("income_rising"), F.lit(" Income is rising.")).otherwise(F.lit("")),
        F.when(F.col("spending_variable"), F.lit(" Spending is highly variable.")).otherwise(F.lit("")),
        F.lit(" Tips: "), F.col("expense_tip"), F.lit(", "), F.col("income_tip"), F.lit(".")))
    earned, spent = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("total_income", "total_expense"))
    short = 0.2 * earned - (earned - spent)
    cut = F.coalesce(F.col("expense_top_amount").cast("double"), F.lit(0.0)) * 0.1
    covered = F.try_divide(F.greatest(earned - spent, F.lit(0.0)), F.col("monthly_expense").cast("double"))
    actions = [
        F.concat(F.lit("Your savings rate is "), F.coalesce(_pct("savings_rate"), F.lit("n/a")), F.when(
            short > 0, F.concat(F.lit(": "), _money(short), F.lit(" short of one fifth of income.")))
            .otherwise(F.lit(": one fifth of income or more is kept."))),
        F.concat(F.lit("A tenth less on "), F.coalesce("expense_top", F.lit("N/A")), F.lit(" frees "), _money(cut), F.lit(".")),
        F.concat(F.lit("What was kept in the period pays for "), F.coalesce(F.format_number(covered, 1), F.lit("n/a")),
                 F.lit(" months of spending.")),
        F.concat(F.lit("At this pace "), _money(F.col("monthly_savings").cast("double") * 12), F.lit(" are kept in twelve months.")),
        F.concat(F.coalesce("income_top", F.lit("N/A")), F.lit(" brings "), F.coalesce(
            _pct(F.try_divide(F.col("income_top_amount").cast("double"), earned) * 100), F.lit("n/a")),
            F.lit(" of income; a loss of it would leave "),
            _money(earned - F.coalesce(F.col("income_top_amount").cast("double"), F.lit(0.0))), F.lit(".")),
    ]
    sections = F.array(
        F.struct(F.lit("header").alias("section"), header.alias("text")),
        F.struct(F.lit("summary").alias("section"), summ.alias("text")),
        F.struct(F.lit("income").alias("section"), F.col("income_text").alias("text")),
        F.struct(F.lit("expenses").alias("section"), F.col("expense_text").alias("text")),
        F.struct(F.lit("health").alias("section"), health.alias("text")),
        F.struct(F.lit("outlook").alias("section"), outlook_text.alias("text")),
        *[F.struct(F.lit("action").alias("section"), a.alias("text")) for a in actions],
    )
    kept = F.filter(sections, lambda s: ~((s["section"] == "outlook") & s["text"].isNull()))
    rows = j.select("owner", F.posexplode(kept).alias("i", "s"))
    return rows.select("owner", (F.col("i") + 1).cast("int").alias("section_no"), F.col("s.section").alias("section"),
                       F.col("s.text").alias("text"))


def outlook_rows(summary: DataFrame, advice: DataFrame) -> DataFrame:
    """One row per owner with both forecast summaries and their advice."""
    e = summary.where(F.col("type") == "Expense").select("owner", F.col("last_yhat").alias("exp_last"),
                                                         F.col("trend").alias("exp_trend"))
    i = summary.where(F.col("type") == "Income").select("owner", F.col("last_yhat").alias("inc_last"),
                                                        F.col("trend").alias("inc_trend"))
    return e.join(i, "owner").join(advice, "owner")
