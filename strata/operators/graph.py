"""Connected components over shared attributes.

Records are linked when they share an attribute value (a phone number, a
company and postcode).  Instead of pairing the records of each value (which
is quadratic in a popular value), each value becomes a node of a bipartite
graph between records and values.  Labels (the smallest record id reachable)
then propagate record -> value -> record with plain aggregates, plus a
pointer-jumping step that follows label chains to shorten the number of
rounds.  Every round is checkpointed, so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def components(records: DataFrame, memberships: DataFrame, id_col: str) -> DataFrame:
    """Label every record with the smallest id of its connected component.

    ``records`` has one row per ``id_col``; ``memberships`` has (``id_col``,
    ``attr``) rows linking records through equal ``attr`` values.  Returns
    (``id_col``, ``component``, ``component_size``).
    """
    checkpoint_dir(records.sparkSession)
    links = memberships.select(id_col, "attr").where(F.col("attr").isNotNull()).distinct().checkpoint(eager=True)
    labels = records.select(id_col, F.col(id_col).alias("label")).checkpoint(eager=True)
    while True:  # labels only ever fall, so this ends
        # Smallest label seen by each attribute value (a map-side combined min).
        by_attr = links.join(labels, id_col).groupBy("attr").agg(F.min("label").alias("attr_label"))
        # Smallest label reachable through any of a record's values.
        via = links.join(by_attr, "attr").groupBy(id_col).agg(F.min("attr_label").alias("via"))
        step = labels.join(via, id_col, "left").select(
            id_col, F.least(F.col("label"), F.coalesce(F.col("via"), F.col("label"))).alias("label")
        )
        # Pointer jumping: adopt the label of one's label.
        hop = step.select(F.col(id_col).alias("_l"), F.col("label").alias("_ll"))
        jumped = step.join(hop, step["label"] == hop["_l"], "left").select(
            id_col, F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), id_col).where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(id_col, F.col("label").alias("component"), "component_size")
