"""Build edges between documents within groups of any size, and find connected components."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from loanloom.functions.draws import uniform
from loanloom.llm.tasks import map_partition_rows
from loanloom.operators.joins import skew_aware_join
from loanloom.storage import materialize, tidy

# Takes member payloads and returns a function of (member index, candidate indices) to a match mask.
type Linker = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]

# Approximate number of members replicated to every block of a split group.
_NUM_HUBS = 8


class SkewFallback(NamedTuple):
    """Fallback that builds edges from member ids for groups with over ``max_strays`` outliers."""

    max_strays: int
    link: Callable[[DataFrame], DataFrame]


def link_groups(
    members_df: DataFrame, linker: Linker, skew_fallback: SkewFallback | None = None
) -> DataFrame:
    """Return enough (id, parent) edges to connect all ``linker`` matches per group; parent < id.

    ``members_df`` is a materialized DataFrame of group, id, payload, and the group's ``size`` and
    number of ``blocks``. No task holds more than two blocks or emits more rows than it receives.

    Each group is first split into blocks that share a few replicated hub members, which connects a
    large group of near-duplicates in linear time. Members left outside the group's largest
    component are outliers and are compared against every block of the group, so no match is missed.
    This takes quadratic time when there are many outliers, so ``skew_fallback`` can provide an
    alternative exact method for those groups.
    """
    num_hubs = f"IF(blocks > 1, least({_NUM_HUBS}, size DIV blocks DIV 2), 0)"
    # The same ids are chosen as hubs across groups, so overlapping groups mostly share their edges.
    is_hub = f"{uniform('hub', 0, 'id')} * size < {num_hubs}"
    tiles = f"IF({is_hub}, sequence(0, blocks - 1), array(pmod(xxhash64(id), blocks)))"
    # Sort hubs first so that a component containing hubs gets the same label in every block.
    tiled_df = members_df.selectExpr(
        "*", f"NOT {is_hub} AS late", f"explode({tiles}) AS tile"
    )
    labels_df = materialize(_label_tile_components(tiled_df, linker))
    outliers_df = _find_outliers(labels_df.filter("blocks > 1"))
    if outliers_df is None:
        return _labels_to_edges(labels_df)
    edges_df = _labels_to_edges(labels_df)
    if skew_fallback is not None:
        counts_df = outliers_df.groupBy("group").count()
        skewed_groups_df = materialize(
            counts_df.filter(f"count > {skew_fallback.max_strays}")
        )
        if not skewed_groups_df.isEmpty():
            ids_df = (
                skew_aware_join(members_df, skewed_groups_df, ["group"], "left_semi")
                .select("id")
                .distinct()
            )
            edges_df = edges_df.union(skew_fallback.link(ids_df))
            outliers_df = materialize(
                skew_aware_join(outliers_df, skewed_groups_df, ["group"], "left_anti")
            )
    return edges_df.union(
        _labels_to_edges(
            _label_tile_components(
                _assign_outlier_tiles(members_df, outliers_df), linker
            )
        )
    )


def _labels_to_edges(labels_df: DataFrame) -> DataFrame:
    edges_df = labels_df.filter("id != label")
    return edges_df.selectExpr(
        "greatest(id, label) AS id", "least(id, label) AS parent"
    )


def _label_tile_components(tiled_df: DataFrame, linker: Linker) -> DataFrame:
    """Label each member with the first id in its connected component within each (group, tile)."""

    def label_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (group, _, num_blocks), tile_rows in itertools.groupby(
            rows, itemgetter(0, 1, 2)
        ):
            ids, payloads = zip(*map(itemgetter(3, 4), tile_rows))
            for member_id, root in zip(
                ids, _find_component_roots(len(ids), linker(payloads))
            ):
                yield group, num_blocks, member_id, ids[root]

    sorted_df = tiled_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "late", "id"
    )
    projected_df = sorted_df.select("group", "tile", "blocks", "id", "payload")
    return map_partition_rows(
        projected_df,
        label_partition,
        "group bigint, blocks bigint, id bigint, label bigint",
    )


def _find_component_roots(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> list[int]:
    """Find each node's component root by graph traversal, testing only unvisited candidates."""
    roots = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            neighbor_mask = is_adjacent(frontier.pop(), unvisited)
            roots[unvisited[neighbor_mask]] = root
            frontier.extend(unvisited[neighbor_mask])
            unvisited = unvisited[~neighbor_mask]
    return roots.tolist()


def _find_outliers(labels_df: DataFrame) -> DataFrame | None:
    """Return (group, id) for members outside their group's largest component, or None if empty."""
    if labels_df.isEmpty():
        return None
    sizes_df = labels_df.groupBy("group", "label").count()
    largest_df = sizes_df.groupBy("group").agg(
        expr("max(struct(count, label)).label AS largest")
    )
    by_member = skew_aware_join(labels_df, largest_df, ["group"], "left").groupBy(
        "group", "id"
    )
    outliers_df = materialize(
        by_member.agg(expr("every(label != largest) AS stray")).filter("stray")
    )
    return None if outliers_df.isEmpty() else outliers_df


def _assign_outlier_tiles(members_df: DataFrame, outliers_df: DataFrame) -> DataFrame:
    """Assign members to tiles that pair each outlier block with every other block in its group."""
    counts_df = outliers_df.groupBy("group").agg(count("*").alias("strays"))
    candidates_df = skew_aware_join(
        members_df.filter("blocks > 1"), counts_df, ["group"]
    )
    flagged_df = candidates_df.join(outliers_df, ["group", "id"], "left").selectExpr(
        "*", "stray IS NULL AS late", "ceil(blocks * strays / size) AS stray_blocks"
    )
    # Outlier blocks are numbered first. Tile (i, j) exists for each outlier block i and any j >= i.
    block_counts_df = flagged_df.selectExpr(
        "*", "greatest(blocks - stray_blocks, 0) + 1 AS other_blocks"
    )
    block = "IF(late, stray_blocks, 0) + pmod(xxhash64(id), IF(late, other_blocks, stray_blocks))"
    paired_blocks = "sequence(0, stray_blocks - 1 + IF(late, 0, other_blocks))"
    paired_df = block_counts_df.selectExpr(
        "*", f"{block} AS block", f"explode({paired_blocks}) AS partner"
    )
    return paired_df.selectExpr(
        "*", "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile"
    )


@tidy
def connected_components(links: DataFrame) -> DataFrame:
    """Map each id to the minimum id in its component, as ``parent``; root ids have no row.

    ``links`` is an edge list of (id, parent) with parent < id. Each iteration points every id at
    the parent of its minimum parent, and connects its other parents to that minimum parent. The
    edge count never increases, and each iteration is materialized.
    """
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        min_parents_df = links.groupBy("id").agg(F.min("parent").alias("smallest"))
        with_min_parent_df = skew_aware_join(links, min_parents_df, ["id"], "left")
        with_grandparent_df = skew_aware_join(
            with_min_parent_df,
            min_parents_df.toDF("parent", "grandparent"),
            ["parent"],
            "left",
        )
        endpoints_df = with_grandparent_df.selectExpr(
            "IF(parent = smallest, id, smallest) AS near",
            "coalesce(grandparent, parent) AS far",
        )
        next_edges_df = endpoints_df.selectExpr(
            "greatest(near, far) AS id", "least(near, far) AS parent"
        )
        links = materialize(next_edges_df.filter("id != parent").distinct())
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every child id has exactly one parent and is not itself a parent."""
    by_node = links.selectExpr(
        "stack(2, id, 1, parent, 0) AS (node, is_child)"
    ).groupBy("node")
    not_converged = expr("max(is_child) = 1 AND count(1) > 1 AS is_unsettled")
    return by_node.agg(not_converged).filter("is_unsettled").count() == 0
