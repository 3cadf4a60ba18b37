"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

An anchor is scored against all rows, in blocks.  Within a block the anchors
form a spanning tree of short edges.  A row's score with an anchor differs
from its score with the anchor's parent by at most the edge's length times
the row's norm, so bounds pass from parent to child and only rows whose
bounds reach the window in question are scored again.

Two passes: the first finds each anchor's positives, the second the rows of
other labels in the window below each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import written

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of the positive's score, in percent.
LEAST_PERCENT = 80
# Rows and anchors that meet in one task at a time.
ROWS_PER_TILE = 4096
ANCHORS_PER_BLOCK = 4096
# Anchors in one spanning tree; each holds bounds for a tile of rows until its children are done.
ANCHORS_PER_TREE = 256
# Whole numbers are exact in a double below this.
EXACT = 2**53


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, so that scores are exact whole numbers.

    NULL if the vector or a component is NULL, NaN or infinite.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    id_column: str = "id",
    label_column: str = "label",
    vector_column: str = "vector",
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score no higher than the positive.

    ``vector_column`` holds whole numbers (see :func:`quantised`).  A score is
    the inner product with the anchor; higher scores come first, ties by
    smaller id.  The positives are the first ``positives`` other rows of the
    anchor's label.  A negative scores at least ``least_percent`` of its
    positive and at most as much.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a NULL id, label or
    vector take no part.  Missing components of shorter vectors count as 0.
    Rows that repeat an id are rows of their own, but never positives of an
    anchor with that id.
    """
    usable = rows.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null")
    table = written(usable.withColumn("nr", F.monotonically_increasing_id()), "vectors")
    count, anchor_count = table.agg(F.count("*"), F.count_if("is_anchor")).first()
    tiles, blocks = max(1, -(-count // ROWS_PER_TILE)), max(1, -(-anchor_count // ANCHORS_PER_BLOCK))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    # Every tile of rows meets every block of anchors once; both are dealt by row number, so no label or id fills one.
    candidates = table.select(
        F.pmod(F.xxhash64("nr"), F.lit(tiles)).alias("tile"), each(blocks).alias("block"),
        "id", "label", "vector",
    ).groupBy("tile", "block")

    def met(anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
        dealt = anchors.select(
            each(tiles).alias("tile"), F.pmod(F.xxhash64("nr"), F.lit(blocks)).alias("block"), *anchors.columns
        )
        return candidates.cogroup(dealt.groupBy("tile", "block")).applyInArrow(search, result)

    anchors = written(table.where("is_anchor").select("nr", "id", "label", "vector"), "anchors")
    near = met(anchors, lambda rows, block: _positives(rows, block, positives), "nr long, id long, score long")
    first = Window.partitionBy("nr").orderBy(F.desc("score"), "id")
    best = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    best = written(best.groupBy("nr").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives")), "positives")

    below = met(
        anchors.join(best, "nr"), lambda rows, block: _negatives(rows, block, negatives, least_percent),
        "nr long, anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    first = Window.partitionBy("nr", "place").orderBy(F.desc("negative_score"), "negative_id")
    return below.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros."""
    values = vectors.combine_chunks()
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    flat = values.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width).astype(float)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _matrices(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors at one width; whole numbers of any size that a score can hold."""
    width = max((max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (rows, anchors)), default=0)
    left, right = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
    if width and width * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) >= EXACT:
        raise ValueError("scores of these vectors exceed 2^53; use a smaller scale")
    return left, right


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """A minimum spanning tree: each point, its parent (-1 for the first) and the distance between them, parents first."""
    square = (points**2).sum(axis=1)
    distance, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    left = np.ones(len(points), bool)
    for _ in range(len(points)):
        at = int(np.where(left, distance, np.inf).argmin()) if parent.max(initial=-1) >= 0 else 0
        left[at] = False
        yield at, int(parent[at]), float(np.sqrt(distance[at])) if parent[at] >= 0 else 0.0
        reach = np.maximum(square + square[at] - 2 * (points @ points[at]), 0)
        closer = left & (reach < distance)
        distance[closer], parent[closer] = reach[closer], at


def tree_scores(
    rows: np.ndarray, anchors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Exact scores of the rows that matter to each anchor.

    ``wanted(anchor, low, high)`` marks, from bounds on all rows' scores, the
    rows to score.  Yields the anchor, those rows' numbers and their scores.
    """
    norms = np.linalg.norm(rows, axis=1)
    for start in range(0, len(anchors), ANCHORS_PER_TREE):
        points = anchors[start : start + ANCHORS_PER_TREE]
        tree = list(spanning_tree(points))
        children = np.bincount([parent for _, parent, _ in tree if parent >= 0], minlength=len(points))
        bounds = {}
        for at, parent, edge in tree:
            if parent < 0:
                low, high = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
            else:
                # A little more than the bound, for rounding.
                reach = norms * (edge * (1 + 1e-9)) + 1e-3
                low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                children[parent] -= 1
                if not children[parent]:
                    del bounds[parent]
            near = np.flatnonzero(wanted(start + at, low, high))
            if 4 * len(near) > len(rows) or parent < 0:  # scoring all is quicker than picking many
                low = high = rows @ points[at]
                scores = low[near]
            else:
                scores = low[near] = high[near] = rows[near] @ points[at]
            if children[at]:
                bounds[at] = low, high
            yield start + at, near, scores


def _positives(rows: pa.Table, block: pa.Table, count: int) -> pa.Table:
    """Of one tile, the first ``count`` rows of each anchor's own label."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own, own_labels, numbers = block["id"].to_numpy(), block["label"].to_numpy(), block["nr"].to_numpy()
    vectors, anchors = _matrices(rows, block)
    out = [(np.zeros(0, np.int64),) * 3]
    for label in np.unique(own_labels):
        same, mine = np.flatnonzero(labels == label), np.flatnonzero(own_labels == label)

        def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            others = ids[same] != own[mine[anchor]]
            sure = low[others]
            # ``count`` rows score at least this much.
            least = np.partition(sure, len(sure) - count)[len(sure) - count] if len(sure) > count else -np.inf
            return others & (high >= least)

        for anchor, near, scores in tree_scores(vectors[same], anchors[mine], wanted):
            first = np.lexsort((ids[same[near]], -scores))[:count]
            out.append((np.full(len(first), numbers[mine[anchor]]), ids[same[near[first]]], scores[first].astype(np.int64)))
    return pa.table([np.concatenate(column) for column in zip(*out, strict=True)], names=["nr", "id", "score"])


def _negatives(rows: pa.Table, block: pa.Table, count: int, least_percent: int) -> pa.Table:
    """Of one tile, the first ``count`` rows of other labels in the window below each positive."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own, own_labels, numbers = block["id"].to_numpy(), block["label"].to_numpy(), block["nr"].to_numpy()
    vectors, anchors = _matrices(rows, block)
    positives = block["positives"].to_pylist()
    names = ["nr", "anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
    out: list[list[int]] = [[] for _ in names]

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        scores = [p["score"] for p in positives[anchor] if p["score"] >= 0]
        if not scores:
            return np.zeros(len(ids), bool)
        return (labels != own_labels[anchor]) & (100 * high >= least_percent * min(scores)) & (low <= max(scores))

    for anchor, near, scores in tree_scores(vectors, anchors, wanted):
        order = np.lexsort((ids[near], -scores))
        near, scores = near[order], scores[order]
        for positive in positives[anchor]:
            top = positive["score"]
            inside = np.flatnonzero((100 * scores >= least_percent * top) & (scores <= top))[:count]
            for i in inside.tolist():
                found = numbers[anchor], own[anchor], positive["place"], positive["id"], top, ids[near[i]], scores[i]
                for column, value in zip(out, found, strict=True):
                    column.append(int(value))
    kinds = [pa.int32() if name == "place" else pa.int64() for name in names]
    return pa.table([pa.array(column, kind) for column, kind in zip(out, kinds, strict=True)], names=names)
