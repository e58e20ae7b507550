"""Round trips of table creation, CSV labels and versioned publishing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerspark.sources import versions
from ledgerspark.sources.schemas import EXPENSES, TABLES
from ledgerspark.sources.tables import create_tables, load, read_category_labels, read_companies, table_path


def test_create_tables_is_typed_and_idempotent(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    assert sorted(create_tables(spark, root)) == sorted(TABLES)
    for name, schema in TABLES.items():
        df = load(spark, root, name)
        assert df.count() == 0 and [f.name for f in df.schema] == [f.name for f in schema]
    rows = spark.createDataFrame([(1, "o", None, None, "Food", "x")], EXPENSES)
    rows.write.mode("overwrite").parquet(table_path(root, "expenses"))
    create_tables(spark, root, ["expenses"])
    assert load(spark, root, "expenses").count() == 1


def test_category_labels_csv_untrimmed(spark):
    folder = tempfile.mkdtemp(prefix="labels-")
    path = os.path.join(folder, "labels.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("description,category,clean_description\n")
        fh.write("Tea at stall  ,food,tea stall\n")
        fh.write("metro card, transport,metro card\n")
    got = read_category_labels(spark, path, fmt="csv").orderBy("description").collect()
    assert [(r["description"], r["category"]) for r in got] == [("Tea at stall  ", "food"), ("metro card", " transport")]
    assert len({r["id"] for r in got}) == 2


def test_csv_lists_are_bound_by_name_and_numbered(spark, tmp_path):
    # A made-up company list with its columns in another order, and a repeated row.
    (tmp_path / "companies.csv").write_text('Company_Name,Sector,Symbol\n"Acme, ""Tools""",x,ACM\nBolt,y,\nBolt,y,\n')
    got = read_companies(spark, str(tmp_path / "companies.csv"), "csv").orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0, "ACM", 'Acme, "Tools"'), (1, None, "Bolt"), (2, None, "Bolt")]
    (tmp_path / "placed.csv").write_text("symbol,position,company_name\nA,7,Ant\n")
    assert [tuple(r) for r in read_companies(spark, str(tmp_path / "placed.csv"), "csv").collect()] == [(7, "A", "Ant")]
    (tmp_path / "labels.csv").write_text("category,description\nfood,tea\nfood,tea\n")
    labels = read_category_labels(spark, str(tmp_path / "labels.csv"), "csv").collect()
    assert [tuple(r) for r in labels] == [(0, "tea", "food"), (1, "tea", "food")]
    (tmp_path / "other.csv").write_text("x,y\n1,2\n")
    with pytest.raises(ValueError):
        read_companies(spark, str(tmp_path / "other.csv"), "csv")


def test_publish_appends_and_replays(spark, sf0001):
    out = tempfile.mkdtemp(prefix="versions-")
    base = load(spark, sf0001, "goals")
    new_rows = base.limit(3).withColumn("id", F.col("id") + 10**12)
    v1 = versions.publish(spark, out, {}, appends={"goals": ([table_path(sf0001, "goals")], new_rows)})
    assert versions.read_published(spark, out, "goals", v1).count() == base.count() + 3
    patched = base.withColumn("saved_amount", F.lit(0).cast("decimal(18,2)"))
    v2 = versions.publish(spark, out, {"goals": patched})
    assert versions.latest_version(spark, out) == v2 > v1
    assert versions.read_published(spark, out, "goals").where(F.col("saved_amount") != 0).count() == 0
    assert versions.latest_version(spark, out, before=v2, table="goals") == v1
    again = versions.publish(spark, out, {"goals": patched}, version=v2, replace=True)
    assert again == v2 and versions.read_published(spark, out, "goals").count() == base.count()
