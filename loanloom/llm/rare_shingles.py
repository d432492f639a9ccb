"""Prefix filtering for set similarity joins (Xiao et al. 2008).

Pages built from one template collide in LSH buckets even when they are not duplicates. With each
set sorted by ascending shingle frequency, two matching sets must share a shingle in their prefixes,
which contain page-specific content rather than boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, explode, row_number

from loanloom.operators.joins import lookup_join
from loanloom.storage import materialize, tidy


@tidy
def possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return (id, parent) edges connecting any two sets with Jaccard similarity >= ``percent``.

    ``sets`` has an id and a ``shingles`` array of distinct values; duplicate rows count once. The
    result may include false positives. It has at most one edge per prefix shingle of a set, rather
    than one per pair of sets, and parent < id.
    """
    shingles_df = materialize(sets.select("id", "shingles").distinct()).selectExpr(
        "id",
        "xxhash64(shingles) AS set_hash",
        "bigint(size(shingles)) AS size",
        "shingles",
    )
    shingles_df = shingles_df.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    frequencies_df = (
        shingles_df.groupBy("shingle")
        .agg(count("*").alias("owners"))
        .filter("owners > 1")
    )
    frequency_window = Window.partitionBy("id", "set_hash").orderBy(
        asc_nulls_first("owners"), "shingle"
    )
    # The overlap of two sets is bounded by their first shared shingle plus the shingles after it.
    ranked_df = lookup_join(
        shingles_df, frequencies_df, ["shingle"], "left"
    ).withColumn("overlap", col("size") + 1 - row_number().over(frequency_window))
    probe_prefix_df = materialize(
        ranked_df.filter(f"owners > 1 AND 100 * overlap >= {percent} * size")
    )
    # The smaller set of a pair needs a larger relative overlap, so a shorter prefix is enough.
    index_prefix_df = probe_prefix_df.filter(
        f"{100 + percent} * overlap >= {2 * percent} * size"
    )
    min_ids_df = index_prefix_df.groupBy("shingle").agg(F.min("id").alias("head"))
    candidates_df = lookup_join(
        probe_prefix_df, min_ids_df, ["shingle"], "left"
    ).filter("id != head")
    return candidates_df.selectExpr(
        "greatest(id, head) AS id", "least(id, head) AS parent"
    )
