"""Repeated lines, also with one word changed, with column functions only.

Equal lines are found by digest.  Lines one word apart share a deletion
variant: taking the differing word out of both leaves equal words.  Every
variant becomes a hashed key, equal keys are joined and the word edit distance
is verified; the earliest line stays.

Two lines one edit apart also agree in their first or their last half, so
only lines that share a half with another line emit variants.  Keys are
summarised before they are joined back, so a line that thousands of others
vary never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import let, likely_among
from lotwise.session import temporary_tables, written

# Shorter lines must be equal; at five words, one edit leaves four fifths of the line.
MIN_WORDS_FOR_EDIT = 5


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Non-blank lines with their place and digest; white space inside a line counts as one space."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    # Blank lines go before the rest is worked out; a filter on the result would work it out twice.
    split = split.where(F.ltrim("content", F.lit(" \t\r\v\f")) != "")
    # Most lines have single spaces only and need no rewriting.
    uneven = F.lit(False)
    for mark in ("  ", "\t", "\r", "\v", "\f"):
        uneven = uneven | F.contains("content", F.lit(mark))
    content = F.trim(F.when(uneven, F.regexp_replace("content", r"[\x20\x09-\x0D]+", " ")).otherwise(F.col("content")))
    # NULL ids come after all others.
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "line")
    return split.select(place.alias("place"), content.alias("content")).withColumn("digest", F.unhex(F.md5("content")))


def _halves(content: Column, size: Column) -> list[Column]:
    """Hashes of the first and last words, for both half lengths that a line one edit away may have.

    The halves are cut from the text itself; building arrays of words would cost far more.
    """
    out = []
    # Both lengths are the same for odd sizes.
    for length, needed in ((F.floor(size / 2), F.lit(True)), (F.floor((size - 1) / 2), size % 2 == 0)):
        length = length.cast("int")
        first = F.call_function("substring_index", content, F.lit(" "), length)
        last = F.call_function("substring_index", content, F.lit(" "), -length)
        for kind, half in (("first", first), ("last", last)):
            out.append(F.when((size >= MIN_WORDS_FOR_EDIT) & needed, F.xxhash64(F.lit(kind), length, half)))
    return out


def _words_in(content: Column) -> Column:
    return F.octet_length(content) - F.octet_length(F.replace(content, F.lit(" "), F.lit(""))) + 1


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines for which an earlier line is equal or one word edit away.

    Lines are ordered by document id and line number.  Returns ``id``,
    ``line`` (from 0), ``keep_id`` and ``keep_line`` (the earliest such line)
    and ``edits`` (0 or 1).  An equal earlier line is preferred unless that one
    itself has an earlier neighbour, which is then named.  Blank lines and NULL
    texts never repeat anything; rows with the same id count as one document.
    """
    names = [f"half{i}" for i in range(4)]
    sized = _lines(docs, id_column, text_column).withColumn("size", _words_in(F.col("content")))
    halves = dict(zip(names, _halves(F.col("content"), F.col("size")), strict=True))
    lines = written(sized.withColumns(halves).drop("size"), "lines")
    distinct = written(
        lines.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("copies"), *[F.first(n).alias(n) for n in names]),
        "distinct-lines",
    )
    near = _near_lines(lines, distinct, names)
    dropped = (
        distinct.join(near, "first", "left")
        .where((F.col("copies") > 1) | F.col("earlier").isNotNull())
        .select("digest", F.coalesce("earlier", "first").alias("keep"), F.col("earlier").isNotNull().cast("int").alias("edits"))
    )
    return (
        lines.select("place", "digest")
        .join(dropped, "digest")
        .where("place <> keep")
        .select("place.id", "place.line", F.col("keep.id").alias("keep_id"), F.col("keep.line").alias("keep_line"), "edits")
    )


def _near_lines(lines: DataFrame, distinct: DataFrame, halves: list[str]) -> DataFrame:
    """``first`` and ``earlier``: distinct lines and the earliest line one word edit before them."""
    with temporary_tables(lines.sparkSession) as temporary:
        keys = distinct.select("first", F.explode(F.array_distinct(F.array(*halves))).alias("half")).where("half is not null")
        shared = keys.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
        related = temporary(keys.join(shared, "half").select("first").distinct(), "related")
        # Few lines have a relative: the others stay out of the shuffle of texts.
        texts = likely_among(lines.select(F.col("place").alias("first"), "content"), F.col("first"), related, "first")
        texts = texts.join(related, "first").dropDuplicates(["first"]).select("first", F.split("content", " ").alias("words"))
        return written(_one_edit_before(temporary(texts, "related-lines"), temporary), "near-lines")


def _one_edit_before(texts: DataFrame, temporary: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Of lines ``first`` with their ``words``, those with an earlier line one word edit away, and that line."""
    hashed = texts.select("first", F.size("words").alias("size"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    replaced = hashed.select("first", F.explode(let(F.col("hashes"), _without_place)).alias("key"))
    earliest = replaced.groupBy("key").agg(F.min("first").alias("earlier"), F.count("*").alias("lines")).where("lines > 1")
    by_replacement = replaced.join(earliest, "key").where("earlier < first").select("first", "earlier").distinct()

    zero = F.array(F.lit(0).cast("long"))
    edged = F.concat(zero, F.col("hashes"), zero)
    chained = temporary(hashed.select("first", "size", edged.alias("edged"), let(edged, _chain).alias("chain")), "chained")
    without = F.transform(F.sequence(F.lit(1), F.col("size")), lambda i: F.xxhash64(
        F.col("chain").bitwiseXOR(_pair(F.col("edged"), i - 1, i)).bitwiseXOR(_pair(F.col("edged"), i, i + 1))
        .bitwiseXOR(_pair(F.col("edged"), i - 1, i + 1)), F.col("size") - 1
    ))
    longer = chained.select(F.col("first").alias("long"), F.explode(F.array_distinct(without)).alias("key"))
    shorter = chained.select(F.col("first").alias("short"), F.xxhash64("chain", "size").alias("key"))
    by_insertion = longer.join(shorter, "key").select(F.greatest("long", "short").alias("first"), F.least("long", "short").alias("earlier"))

    found = temporary(by_replacement, "replaced").unionByName(temporary(by_insertion, "inserted")).distinct()
    both = found.join(texts, "first").join(texts.select(F.col("first").alias("earlier"), F.col("words").alias("other")), "earlier")
    return both.where(_one_edit(F.col("words"), F.col("other"))).groupBy("first").agg(F.min("earlier").alias("earlier"))


def _all_of(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _without_place(hashes: Column) -> Column:
    """For each word, a hash of all others with their places: equal for lines that differ in that word only."""
    return let(
        F.transform(hashes, lambda h, i: F.xxhash64(h, i)),
        lambda placed: let(
            _all_of(placed),
            lambda every: F.transform(placed, lambda p, i: F.xxhash64(every.bitwiseXOR(p), i, F.size(placed))),
        ),
    )


def _pair(edged: Column, a: Column, b: Column) -> Column:
    return F.xxhash64(F.get(edged, a), F.get(edged, b))


def _chain(edged: Column) -> Column:
    """A hash of a line by its pairs of neighbouring words; taking a word out changes three pairs."""
    return _all_of(F.transform(F.sequence(F.lit(0), F.size(edged) - 2), lambda i: _pair(edged, i, i + 1)))


def _one_edit(a: Column, b: Column) -> Column:
    """True if one word replaced, added or taken out turns ``a`` into ``b``."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    at = F.array_position(same, F.lit(False)).cast("int")  # the first differing word, from 1
    rest = lambda words, start: F.slice(words, start, F.greatest(F.size(words) - start + 1, F.lit(0)))
    return (
        F.when(F.size(a) == F.size(b), rest(a, at + 1) == rest(b, at + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, at + 1) == rest(b, at))
        .when(F.size(b) == F.size(a) + 1, rest(b, at + 1) == rest(a, at))
        .otherwise(False)
    )
