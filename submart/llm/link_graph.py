"""Connected components of a graph given as (low, high) edges between integer node ids."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from submart.llm.frames import map_partitions, record_batch, stored
from submart.operators.components import connected_components

EDGE_COLUMNS = ("low", "high")
LINKS_AT_ONCE = 500_000


def find_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component`, identified by the component's smallest node id.

    Edges are first reduced to star graphs within each partition, in bounded chunks and without a shuffle.
    """
    edges = stored(edges.toDF(*EDGE_COLUMNS))
    coalesced = edges.coalesce(max(1, ceil(edges.count() / LINKS_AT_ONCE)))
    non_roots = connected_components(
        map_partitions(coalesced, _reduce_to_stars, "a long, b long")
    )
    return stored(
        non_roots.union(non_roots.select("component", "component").distinct())
    )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        while sum(map(len, buffered)) < LINKS_AT_ONCE and (
            next_batch := next(batches, None)
        ):
            buffered.append(next_batch)
        edges = pa.concat_batches(buffered)
        nodes, endpoints = np.unique(
            [edges[column].to_numpy() for column in EDGE_COLUMNS], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield record_batch(a=nodes, b=nodes[roots])
