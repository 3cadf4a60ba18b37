"""Near-duplicate texts by SimHash fingerprints, compared exactly.

Every pair of fingerprints within the radius is found, with no banding that
could miss one.  Distinct fingerprints are dealt into tiles by how many bits
they have set.  Two fingerprints whose counts differ by more than the radius
can't be within it, so only tiles of near counts are paired; a pair of tiles
is compared in numpy by exclusive-or and bit counts.  A tile pair reports just
enough links to keep its groups connected, so a group of copies never becomes
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import text_slices
from lotwise.operators.components import connected_components
from lotwise.session import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Fingerprints in one tile on average; a tile travels as one value of 64 KB.
TILE = 8192
# Rows of a tile compared with the other tile at once.
ROWS_AT_ONCE = 128


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``, as an unsigned 64-bit number.

    A-Z count as lower case, words end at ASCII white space, and repeated
    shingles count each time.  Texts with fewer words than a shingle are one
    shingle; texts without words give 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a bigint) in place of column ``text_column``.

    NULL texts count as empty.
    """
    kept = docs.drop("fingerprint")
    schema = kept.drop(text_column).withColumn("fingerprint", F.lit(0).cast("long")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column):
                values = [fingerprint(t or "", shingle_words) for t in part.column(text_column).to_pylist()]
                signed = pa.array(np.array(values, np.uint64).view(np.int64))
                rest = part.drop_columns([text_column])
                yield pa.RecordBatch.from_arrays([*rest.columns, signed], names=[*rest.schema.names, "fingerprint"])

    return kept.mapInArrow(add, schema)


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``fingerprint`` within ``max_distance`` bits.

    Two distinct fingerprints within the distance end up in one component of
    the returned links; not every such pair is itself returned.
    """
    spark = fingerprints.sparkSession
    distinct = fingerprints.select("fingerprint").distinct().withColumn("ones", F.bit_count("fingerprint"))
    distinct = written(distinct, "fingerprints")
    # At most 65 rows: tiles are numbered by set bits, so near counts are neighbours.
    counts = {r["ones"]: r["count"] for r in distinct.groupBy("ones").count().collect()}
    first = np.cumsum([0] + [-(-counts.get(ones, 0) // tile) for ones in range(65)]).tolist()
    layout = spark.createDataFrame(
        [(ones, first[ones], first[ones + 1], first[min(ones + max_distance, 64) + 1] - 1) for ones in counts],
        "ones int, start int, stop int, last int",
    )
    tiles = written(
        distinct.join(F.broadcast(layout), "ones")
        .withColumn("tile", F.expr("start + pmod(xxhash64(fingerprint), stop - start)"))
        .groupBy("tile", "last")
        .agg(F.collect_list("fingerprint").alias("members")),
        "tiles",
    )
    left = tiles.select(F.explode(F.sequence("tile", "last")).alias("other"), F.col("tile").alias("one"), F.col("members").alias("left"))
    pairs = left.join(tiles.select(F.col("tile").alias("other"), F.col("members").alias("right")), "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other, left, right in zip(*(batch.column(c) for c in ("one", "other", "left", "right")), strict=True):
                ends = _spanning_links(_words(left), None if one == other else _words(right), max_distance)
                if len(ends):
                    yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return pairs.select("one", "other", "left", "right").mapInArrow(compare, "a bigint, b bigint")


def _words(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _spanning_links(left: np.ndarray, right: np.ndarray | None, max_distance: int) -> np.ndarray:
    """Links among two tiles, at most one fewer than they hold fingerprints.

    Without ``right``, the tile is compared with itself.
    """
    values = left if right is None else np.concatenate([left, right])
    columns = values if right is None else right
    offset = 0 if right is None else len(left)
    group, links = np.arange(len(values)), []
    for start in range(0, len(left), ROWS_AT_ONCE):
        near = np.bitwise_count(left[start : start + ROWS_AT_ONCE, None] ^ columns) <= max_distance
        for i in np.flatnonzero(near.any(axis=1)):
            hit = np.flatnonzero(near[i]) + offset
            apart, at = np.unique(group[hit], return_index=True)
            other = apart != group[start + i]
            if other.any():
                links += [(values[start + i], values[hit[k]]) for k in at[other]]
                group[np.isin(group, apart[other])] = group[start + i]
    return np.array(links, np.uint64).view(np.int64).reshape(-1, 2)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents that are linked by fingerprints within ``max_distance`` bits.

    Returns ``id``, ``fingerprint`` (bigint) and ``component_id``, the smallest
    id that can be reached over links, the row's own included.  One row comes
    back for each input row; NULL ids stay NULL and never name a group unless
    it has no other id.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    hashed = written(with_fingerprints(source, "text", shingle_words), "hashed")
    groups = connected_components(near_links(hashed, max_distance), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = written(
        hashed.join(groups, "fingerprint", "left").select(
            "id", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
        ),
        "grouped",
    )
    lowest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(lowest, "component").select("id", "fingerprint", "component_id")
