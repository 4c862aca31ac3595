"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (a, b) reaches, as node and label.

    Nodes take the least label among their neighbours, and then the label of that
    label, until nothing changes. Labels travel twice as far each time.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    total = None
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("label", "near").alias("label")
        )
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(spread.join(ahead, "label").select("node", F.least("label", "next").alias("label")), "labels")
        # Labels only ever fall, so an equal sum means equal labels.
        new = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new == total:
            return labels
        total = new
