"""Benchmark items that leaked into a corpus, also reworded.

Passages are compared by their telling words first: benchmark items and
windows of documents become TF-IDF vectors, and singular value decompositions
of the items, worked out by Spark tasks, give latent spaces in which a cosine
search proposes candidates.  Each space serves a group of items and has as many
dimensions as it takes to keep them whole.  Word statistics cover the corpus.
Places that hold an item word for word are candidates whatever surrounds them.
A candidate counts as a leak if it holds most of the item's words in order
(longest common subsequence) and the item's answer as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.crf import Words, words_of
from lotwise.llm.text import text_slices

# Benchmark text, in bytes, that one index is meant to hold; it is sent to every executor.
PART_BYTES = 1 << 20
# Items of fewer words say too little once reworded; they are sought word for word.
MIN_REWORDED_WORDS = 5
# Items that share a latent space, and numbers that its table of words may hold; long items share it with fewer.
SPACE_ITEMS, SPACE_NUMBERS = 150, 4 << 20
MIN_COSINE = 0.5
# Shares of the item's words, and of its answer's, that a leak holds in order.
MIN_ITEM_SHARE, MIN_ANSWER_SHARE = 0.6, 0.6
# Without an answer column, an item's last words stand for its answer.
ANSWER_WORDS = 5
SLICE_BYTES = 1 << 20
WINDOWS_AT_ONCE = 2000
LETTERS_AND_DIGITS = r"[^\p{L}\p{N}]+"


@dataclass
class LatentSpace:
    """Latent vectors of items that are sought in windows of ``width`` words.

    ``row`` gives each vocabulary word's row in ``to_latent``, -1 for words
    that none of the items uses and, at its end, for words out of the vocabulary.
    """

    width: int
    items: np.ndarray
    row: np.ndarray
    to_latent: np.ndarray
    vectors: np.ndarray


@dataclass
class Anchors:
    """Each item's rarest word, by which copies of it are looked up.

    ``items`` are sorted by that word; those of a word start at ``first`` and
    are ``count`` many.  ``at`` is the word's place in each item.
    """

    items: np.ndarray
    first: np.ndarray
    count: np.ndarray
    at: np.ndarray


@dataclass
class LeakIndex:
    """Benchmark items as word numbers, with what finds their copies and reworded forms."""

    ids: list
    whole_ids: bool
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: pa.Array
    weights: np.ndarray
    unknown_weight: float
    anchors: Anchors
    spaces: list[LatentSpace]


def benchmark_parts(benchmark: DataFrame, text_column: str = "text") -> list[DataFrame]:
    """Cut a benchmark into parts of about ``PART_BYTES`` of text, each small enough for one index."""
    size = benchmark.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    count = max(1, -(-size // PART_BYTES))
    part = F.pmod(F.xxhash64(text_column), F.lit(count))
    return [benchmark.where(part == i) for i in range(count)] if count > 1 else [benchmark]


def build_index(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
    answer_column: str | None = None, doc_text_column: str = "text",
) -> LeakIndex:
    """Index the items of ``benchmark`` for a search over ``docs``.

    Items without any word are left out.  Word statistics cover all of
    ``docs``.  Give a large benchmark in parts (``benchmark_parts``).
    """
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    rows = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), answer.alias("answer")).collect()
    words = words_of(pa.array([r["text"] for r in rows], pa.string()), LETTERS_AND_DIGITS)
    vocabulary = pc.unique(words.forms.filter(pc.greater(pc.binary_length(words.forms), 0)))
    of_items = _by_text(words, vocabulary, len(rows))
    answers = _by_text(words_of(pa.array([r["answer"] for r in rows], pa.string()), LETTERS_AND_DIGITS), vocabulary, len(rows))
    kept = [i for i, w in enumerate(of_items) if len(w)]
    items = [of_items[i] for i in kept]
    weights = _word_weights(docs.select(F.col(doc_text_column).alias("text")), vocabulary)
    return LeakIndex(
        [rows[i]["id"] for i in kept],
        dict(benchmark.dtypes)[id_column] in ("tinyint", "smallint", "int", "bigint"),
        items,
        [answers[i] if len(answers[i]) else of_items[i][-ANSWER_WORDS:] for i in kept],
        vocabulary,
        weights,
        float(np.median(weights)) if len(weights) else 0.0,
        _anchors(items, weights),
        _latent_spaces(docs.sparkSession, items, weights),
    )


def _numbers(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Each word's number in the vocabulary, -1 where it isn't in it."""
    found = pc.fill_null(pc.index_in(words.forms, vocabulary), -1).to_numpy(zero_copy_only=False)
    return found[words.form] if len(found) else np.zeros(0, np.int64)


def _by_text(words: Words, vocabulary: pa.Array, texts: int) -> list[np.ndarray]:
    numbers = _numbers(words, vocabulary)
    known = numbers >= 0
    ends = np.cumsum(np.bincount(words.text[known], minlength=texts))[:-1]
    return np.split(numbers[known], ends) if texts else []


def _word_weights(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Inverse document frequency of each vocabulary word over all documents."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents = np.zeros(size, np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words = words_of(part.column("text"), LETTERS_AND_DIGITS)
                numbers = _numbers(words, vocabulary)
                known = numbers >= 0
                pairs = np.unique(words.text[known].astype(np.int64) * size + numbers[known])
                held += np.bincount(pairs % max(1, size), minlength=size)
                documents += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, documents)), pa.array(np.arange(size + 1))], names=["n", "word"])

    # One row for each vocabulary word, however many tasks counted.
    counts = np.zeros(size + 1)
    for row in texts.mapInArrow(count, "n bigint, word bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.01


def _anchors(items: list[np.ndarray], weights: np.ndarray) -> Anchors:
    at = np.array([int(np.argmax(weights[w])) for w in items], np.int64)
    word = np.array([w[i] for w, i in zip(items, at, strict=True)], np.int64)
    # One more word than the vocabulary has stands for all others.
    count = np.bincount(word, minlength=len(weights) + 1)
    return Anchors(np.argsort(word, kind="stable"), np.cumsum(count) - count, count, at)


def _width(item: np.ndarray) -> int:
    """Words of the windows in which an item is sought."""
    return max(16, 1 << (len(item) - 1).bit_length())


def _latent_spaces(spark: SparkSession, items: list[np.ndarray], weights: np.ndarray) -> list[LatentSpace]:
    """Latent spaces of all items; each task decomposes the TF-IDF vectors of its own groups."""
    widths = np.array([_width(w) for w in items], int)
    groups = []
    long_enough = np.array([len(w) >= MIN_REWORDED_WORDS for w in items], bool)
    for width in np.unique(widths[long_enough]).tolist():
        same = np.flatnonzero(long_enough & (widths == width))
        size = max(1, min(SPACE_ITEMS, isqrt(SPACE_NUMBERS // width)))
        groups += [(width, part) for part in np.array_split(same, -(-len(same) // size))]
    if not groups:
        return []
    used = [np.unique(np.concatenate([items[i] for i in part])) for _, part in groups]
    rows = [
        (nr, weights[words].tolist(), [np.searchsorted(words, items[i]).tolist() for i in part])
        for nr, ((_, part), words) in enumerate(zip(groups, used, strict=True))
    ]

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                weight = np.array(group["weights"])
                passages = np.array([np.bincount(w, minlength=len(weight)) * weight for w in group["items"]])
                # Of equal lengths, so that items of common words keep their dimensions too.
                _, strength, basis = np.linalg.svd(_unit(passages), full_matrices=False)
                table = (weight[:, None] * basis[strength > 1e-6 * strength[0]].T).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([group["nr"]]), pa.array([table.tobytes()], pa.binary())], names=["nr", "part"])

    frame = spark.createDataFrame(rows, "nr bigint, weights array<double>, items array<array<bigint>>")
    tables = {r["nr"]: r["part"] for r in frame.mapInArrow(decompose, "nr bigint, part binary").collect()}
    spaces = []
    for nr, ((width, part), words) in enumerate(zip(groups, used, strict=True)):
        row = np.full(len(weights) + 1, -1, np.int32)
        row[words] = np.arange(len(words))
        to_latent = np.frombuffer(tables[nr], np.float32).reshape(len(words), -1)
        vectors = np.array([to_latent[row[items[i]]].sum(axis=0) for i in part], np.float32)
        spaces.append(LatentSpace(width, part, row, to_latent, _unit(vectors)))
    return spaces


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def find_leaks(docs: DataFrame, index: LeakIndex, text_column: str = "text") -> DataFrame:
    """Add ``leaks`` to every row: the benchmark items that its text holds.

    Each has ``item_id``, ``item_share`` and ``answer_share`` (shares of the
    item's and the answer's words found in order) and the range of words they
    were found in.  NULL and empty texts hold none.  A column already named
    ``leaks`` is replaced.
    """
    shared, kept = docs.sparkSession.sparkContext.broadcast(index), docs.drop("leaks")
    whole = index.whole_ids
    kind = "bigint" if whole else "string"
    added = docs.sparkSession.createDataFrame(
        [], f"leaks array<struct<item_id:{kind},item_share:double,answer_share:double,first_word:int,last_word:int>>"
    ).schema
    arrow = pa.list_(
        pa.struct(
            [("item_id", pa.int64() if whole else pa.string()), ("item_share", pa.float64()),
             ("answer_share", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column, SLICE_BYTES):
                leaks = pa.array(_leaks(part.column(text_column), shared.value), arrow)
                yield pa.RecordBatch.from_arrays([*part.columns, leaks], names=[*part.schema.names, "leaks"])

    return kept.mapInArrow(search, type(added)([*kept.schema.fields, *added.fields]))


def _leaks(texts: pa.Array, index: LeakIndex) -> list[list[dict]]:
    words = words_of(texts, LETTERS_AND_DIGITS)
    numbers = _numbers(words, index.vocabulary)
    best: dict[tuple[int, int], dict] = {}
    starts = np.searchsorted(words.text, np.arange(len(texts) + 1))
    reworded = (_candidates(words, numbers, index, space) for space in index.spaces)
    for text, at, stop, item in chain(_copies(words, numbers, index), chain.from_iterable(reworded)):
        known = best.get((text, item), {"item_share": 0})["item_share"]
        if known == 1:
            continue
        margin = _width(index.words[item]) // 4
        first = max(0, at - margin)
        passage = numbers[starts[text] + first : min(starts[text + 1], starts[text] + stop + margin)]
        share = _common_share(index.words[item], passage)
        if share < MIN_ITEM_SHARE or share <= known:
            continue
        answer = _common_share(index.answers[item], passage)
        if answer >= MIN_ANSWER_SHARE:
            best[text, item] = {
                "item_id": index.ids[item], "item_share": share, "answer_share": answer,
                "first_word": first, "last_word": first + len(passage) - 1,
            }
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for (text, _), leak in sorted(best.items()):
        found[text].append(leak)
    return found


def _copies(words: Words, numbers: np.ndarray, index: LeakIndex) -> list[tuple[int, int, int, int]]:
    """Text, first word, end and item wherever a text holds an item word for word."""
    # Signs between words don't count, as they don't in items.
    filled = np.flatnonzero(pc.greater(pc.binary_length(words.forms), 0).to_numpy(zero_copy_only=False)[words.form])
    own, text, anchors = numbers[filled], words.text[filled], index.anchors
    place = np.flatnonzero(anchors.count[own])
    if not len(place):
        return []
    count = anchors.count[own[place]]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    item = anchors.items[np.repeat(anchors.first[own[place]], count) + nth]
    sizes = np.array([len(w) for w in index.words])
    begins, flat = np.cumsum(sizes) - sizes, np.concatenate(index.words)
    start = np.repeat(place, count) - anchors.at[item]
    inside = (start >= 0) & (start + sizes[item] <= len(own))
    start, item = start[inside], item[inside]
    whole = text[start] == text[start + sizes[item] - 1]
    start, item = start[whole], item[whole]
    # One word of every place at a time; few places are left after the first words.
    for ahead in range(int(sizes.max())):
        if not len(start):
            return []
        at = np.minimum(ahead, sizes[item] - 1)
        same = own[start + at] == flat[begins[item] + at]
        start, item = start[same], item[same]
    first, last = words.at[filled[start]], words.at[filled[start + sizes[item] - 1]]
    return list(zip(text[start].tolist(), first.tolist(), (last + 1).tolist(), item.tolist(), strict=True))


def _candidates(words: Words, numbers: np.ndarray, index: LeakIndex, space: LatentSpace) -> list[tuple[int, int, int, int]]:
    """Text, first word, end and item wherever a window is near an item of ``space``."""
    rows, width = space.row[numbers], space.width
    if not (rows >= 0).any():
        return []
    step = width // 4
    # Windows start every quarter of their width.  Squared lengths, over all words and over those that the items use:
    first = np.flatnonzero(words.at % step == 0)
    text, at = words.text[first], words.at[first]
    squares = np.add.reduceat(np.where(numbers < 0, index.unknown_weight, index.weights[numbers]) ** 2, first)
    familiar = np.add.reduceat(np.where(rows < 0, 0, index.weights[numbers]) ** 2, first)
    lengths, shared = squares.copy(), familiar.copy()
    for ahead in range(1, 4):
        same = np.flatnonzero(text[ahead:] == text[:-ahead])
        lengths[same] += squares[same + ahead]
        shared[same] += familiar[same + ahead]
    # A window near an item owes enough of its length to words that the items use; only such windows are projected.
    open_ = np.flatnonzero(shared >= lengths * MIN_COSINE**2)
    stops = np.append(first[1:], len(numbers))
    found, item = [], []
    # As many windows at once as keep their projections small.
    for part in range(0, len(open_), WINDOWS_AT_ONCE):
        windows = open_[part : part + WINDOWS_AT_ONCE]
        # Windows overlap, so each quarter is projected once and windows add up theirs.
        quarters = np.minimum(windows[:, None] + np.arange(4), len(first) - 1)
        own = (text[quarters] == text[windows][:, None]) & (quarters == windows[:, None] + np.arange(4))
        used, place = np.unique(quarters[own], return_inverse=True)
        at_quarter = np.full(quarters.shape, len(used))
        at_quarter[own] = place
        projected = _projections(rows, first[used], stops[used], space.to_latent)[at_quarter].sum(axis=1)
        near = projected @ space.vectors.T
        at_row, at_item = np.nonzero(near >= MIN_COSINE * np.sqrt(lengths[windows])[:, None])
        found.append(windows[at_row])
        item.append(at_item)
    if not found:
        return []
    found, item = np.concatenate(found), np.concatenate(item)
    return list(zip(text[found].tolist(), at[found].tolist(), (at[found] + width).tolist(), space.items[item].tolist(), strict=True))


def _projections(rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, to_latent: np.ndarray) -> np.ndarray:
    """Latent vectors of the short word ranges from ``starts`` to ``stops``, and a zero vector after them."""
    out = np.zeros((len(starts) + 1, to_latent.shape[1]), np.float32)
    # One word of every range at a time: far faster in numpy than summing range by range.
    for ahead in range(int((stops - starts).max(initial=0))):
        inside = np.flatnonzero(starts + ahead < stops)
        words = rows[starts[inside] + ahead]
        out[inside[words >= 0]] += to_latent[words[words >= 0]]
    return out


def _common_share(wanted: np.ndarray, passage: np.ndarray) -> float:
    """Length of the longest common subsequence as a share of ``wanted``, 64 and more words at a time as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(wanted.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(wanted)) - 1
    open_ = everything
    for word in passage[passage >= 0].tolist():
        if hit := open_ & places.get(word, 0):
            open_ = ((open_ + hit) | (open_ - hit)) & everything
    return (len(wanted) - open_.bit_count()) / len(wanted)
