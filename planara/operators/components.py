"""Connected components for graphs of any size and diameter.

Each task contracts its local links into stars. Nodes that belong to several stars link the centres of those stars,
and the resulting smaller graph is contracted recursively. Centres are chosen by hash priority, so even a long chain
shrinks by a constant fraction in each round (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local
contractions", 2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planara.plans.frames import named
from planara.plans.skew import lookup
from planara.plans.staging import stage, stage_measured
from planara.session import task_rows


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    ``links`` is an edge list with the bigint columns ``node`` and ``other``. The label is one of the component's nodes.
    """
    labelled = nodes.join(_label_components(links, 0), "node", "left")
    return labelled.selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS component"
    )


def _label_components(links: DataFrame, depth: int) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one link."""
    links_per_task = task_rows(links.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, _coalesce_batches(batches, 2 * links_per_task))

    with_priorities = links.selectExpr(
        "node",
        "other",
        *(
            f"xxhash64({depth}, {endpoint}) AS {endpoint}_lot"
            for endpoint in ("node", "other")
        ),
    )
    # A retried task may batch its links differently. Stage the stars so that output from different attempts never mixes.
    stars = stage(
        with_priorities.mapInArrow(
            contract_partition, "node bigint, centre bigint, lot bigint"
        )
    )
    # A node belongs to at most one star per coalesced batch, which bounds the size of its set of centres.
    node_centres = stars.groupBy("node").agg(
        *named(centres="sort_array(collect_set(struct(lot, centre))).centre")
    )
    node_centres, stats = stage_measured(node_centres, n_links="sum(size(centres) - 1)")
    if not stats["n_links"]:
        return node_centres.selectExpr("node", "centres[0] AS component")

    contracted_links = (
        node_centres.selectExpr(
            "centres[0] AS centre", "explode(slice(centres, 2, size(centres))) AS peer"
        )
        .distinct()
        .selectExpr("stack(2, centre, peer, peer, centre) AS (node, other)")
        .repartition(2 * stats["n_links"] // links_per_task + 1, "node")
    )
    centre_labels = _label_components(contracted_links, depth + 1).withColumnRenamed(
        "node", "centre"
    )
    labelled = lookup(
        node_centres.selectExpr("node", "centres[0] AS centre"),
        centre_labels,
        ["centre"],
        "left",
    )
    return labelled.selectExpr("node", "coalesce(component, centre) AS component")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Concatenate batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest hash priority (``lot``) in its component within these links."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    priorities = np.concatenate(
        [links["node_lot"].to_numpy(), links["other_lot"].to_numpy()]
    )
    nodes, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    order = np.argsort(priorities[first_index], kind="stable")
    src, dst = np.split(np.argsort(order)[inverse], 2)
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return pa.record_batch(
        {
            "node": nodes[order],
            "centre": nodes[order][parent],
            "lot": priorities[first_index][order][parent],
        }
    )
