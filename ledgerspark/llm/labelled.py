"""Bounded samples of labelled documents, to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``most`` documents for either value of ``label``.

    Documents are picked by a hash of their id, so the choice is the same each time.
    Rows without an id, label or text and texts of over 20,000 characters are not used
    for fitting.  An id that occurs several times gives one text.
    """
    picks = None
    for value in (0, 1):
        own = (labels.where((F.col(label) == value) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        picks = own if picks is None else picks.unionByName(own)
    rows = (docs.select("doc_id", "text").where(F.length("text") <= LONGEST).join(F.broadcast(picks), "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return [r["text"] for r in rows], [r["label"] for r in rows]
