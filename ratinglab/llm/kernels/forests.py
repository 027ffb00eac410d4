"""Connected components within bounded-size tiles, reducing the edges to one per node."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from ratinglab.kernels.arrays import to_list_array
from ratinglab.llm.kernels.words import group_batches

TILES_PER_BATCH = 64


def link_tiles(
    batches: Iterator[pa.RecordBatch], are_linked: Callable[[pa.Array], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Replace `payload` with columns describing each row's connected component in its `tile`.

    `root` is the component's first `doc_id`; `anchors` lists the IDs of its `is_anchor` rows.
    """

    def link_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids = tile["doc_id"].to_numpy()
        root_idx = (
            label_components(are_linked(tile["payload"]))
            if len(ids) > 1
            else np.zeros(1, int)
        )
        anchor_idx = np.flatnonzero(tile["is_anchor"].to_numpy(zero_copy_only=False))
        is_connected = root_idx[:, None] == root_idx[anchor_idx]
        anchor_ids = to_list_array(
            ids[anchor_idx[is_connected.nonzero()[1]]], is_connected.sum(axis=1)
        )
        with_root = tile.drop_columns(["payload"]).append_column(
            "root", pa.array(ids[root_idx])
        )
        return with_root.append_column("anchors", anchor_ids)

    tiles = map(link_tile, group_batches(batches, "tile"))
    while chunk := list(islice(tiles, TILES_PER_BATCH)):
        yield pa.concat_batches(chunk)


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(labels)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
