"""License notices inside documents, with column functions only.

Texts become five-word shingles, hashed, and every two neighbours a window of
six words.  A window's smaller shingle under each of several independent hash
orders makes its bands; a notice is retrieved wherever one of its own windows
has an equal band.  A window inside a notice always has.  A notice of a single
shingle, the hardest case, lies in two windows and is the smaller one of neither
in a third of all orders, so it is missed with probability (1/3) ** BANDS, about
two in a million.

What was retrieved is then checked exactly: a document holds a notice if it
holds most of the notice's own shingles in one place.  Licenses of one family
share most of their wording, so a notice whose shingles all belong to another
license's notice that the document holds more of doesn't count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.notices import NOTICES
from lotwise.llm.text import let

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Words that a document may add to a notice or leave out in one go.
MAX_SHIFT = 16
# Hash orders, one for each band.
BANDS = 12
# Shingles of notices that are searched for at once; longer lists take several passes over the documents.
PASS_SHINGLES = 5_000


def _words(text: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.split(plain, " ")


def _shingles(text: Column) -> Column:
    """Hashes of a text's shingles in their order, none for texts of fewer words."""

    def cut(words: Column) -> Column:
        starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1))
        return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS)))

    return let(_words(text), cut)


def _windows(rows: DataFrame) -> DataFrame:
    """One row for each window of ``shingles``: both shingles, and the place of the ``right`` one, ``at``.

    The first window of a text has no left shingle, the last one no right.
    """
    pairs = let(F.col("shingles"), lambda keys: F.arrays_zip(F.concat(F.array(F.lit(None).cast("long")), keys).alias("left"), keys.alias("right")))
    return rows.select("id", F.posexplode(pairs).alias("at", "pair")).select("id", "at", "pair.left", "pair.right")


def _band(nr: int) -> Column:
    """The smaller shingle of a window under hash order ``nr``."""
    return F.least(F.xxhash64(F.coalesce("left", "right"), F.lit(nr)), F.xxhash64(F.coalesce("right", "left"), F.lit(nr)))


def _retrieved(windows: DataFrame, templates: DataFrame) -> DataFrame:
    """Windows of documents with each notice that one of their bands retrieves."""
    bands = F.array(*[_band(nr) for nr in range(BANDS)])
    # Bounded by the notices, not by the documents.
    index = _windows(templates).select(F.col("id").alias("notice"), F.posexplode(bands).alias("band", "smallest")).distinct().collect()
    known: dict[int, set[int]] = {nr: set() for nr in range(BANDS)}
    for row in index:
        known[row["band"]].add(row["smallest"])
    # Nearly all windows end here, inside generated code.
    near = windows.where(reduce(Column.__or__, [_band(nr).isin(sorted(smallest)) for nr, smallest in known.items()]))
    lookup = windows.sparkSession.createDataFrame(index, "notice int, band int, smallest long")
    matched = near.select("*", F.posexplode(bands).alias("band", "smallest")).join(F.broadcast(lookup), ["band", "smallest"])
    return matched.select("id", "at", "left", "right", "notice").distinct()


def _passes(templates: DataFrame) -> list[list[int]]:
    """Notices in groups of about ``PASS_SHINGLES`` shingles."""
    groups: list[list[int]] = []
    held = PASS_SHINGLES
    for row in templates.where(F.size("shingles") > 0).select("id", F.size("shingles").alias("size")).orderBy("id").collect():
        if held + row["size"] > PASS_SHINGLES:
            groups.append([])
            held = 0
        groups[-1].append(row["id"])
        held += row["size"]
    return groups


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents and the licenses whose notices they hold.

    ``notices`` are pairs of a license's identifier and a wording of at least
    five words, ``NOTICES`` by default.  Returns one row for each document and
    license: ``id``, ``license``, ``containment`` (share of the notice's
    distinct shingles that the document holds, at least ``MIN_CONTAINMENT``)
    and ``first_word``.  NULL and short texts hold none; rows that repeat an
    id count as one document.
    """
    spark = docs.sparkSession
    named = list(NOTICES if notices is None else notices)
    wordings = spark.createDataFrame([(i, *notice) for i, notice in enumerate(named)], "id int, license string, text string")
    templates = wordings.select("id", "license", _shingles(F.col("text")).alias("shingles"))
    lookup = templates.select(F.col("id").alias("notice"), F.posexplode("shingles").alias("place", "key"))
    windows = _windows(docs.select(F.col(id_column).alias("id"), _shingles(F.col(text_column)).alias("shingles")))
    found = [_retrieved(windows, templates.where(F.col("id").isin(group))) for group in _passes(templates)]
    if not found:
        raise ValueError(f"no notice has {SHINGLE_WORDS} words")

    # Shingles of one notice lie as far apart as in its wording, give or take a shift.  Stretches overlap by half,
    # so one of them holds all that belongs together.
    begin = F.col("at") - F.col("place")
    stretches = F.array(*[F.floor((begin + half) / (2 * MAX_SHIFT)) * 2 + F.lit(half // MAX_SHIFT) for half in (0, MAX_SHIFT)])
    sides = ((1, "left"), (0, "right"))
    counted = (
        reduce(DataFrame.unionByName, found)
        .select("id", "notice", F.explode(F.array(*[F.struct((F.col("at") - back).alias("at"), F.col(key).alias("key")) for back, key in sides])).alias("part"))
        .select("id", "notice", "part.*")
        .join(F.broadcast(lookup), ["notice", "key"])
        .select("id", "notice", "key", "at", F.explode(stretches).alias("stretch"))
        .groupBy("id", "notice", "stretch")
        .agg(F.collect_set("key").alias("found"), F.min("at").alias("first_word"))
    )
    held = templates.select(F.col("id").alias("notice"), "license", F.size(F.array_distinct("shingles")).alias("shingles"))
    verified = counted.join(F.broadcast(held), "notice").withColumn("containment", F.size("found") / F.col("shingles"))

    def variant(one: Column, other: Column) -> Column:
        """Whether ``one`` was found only because ``other``, of another license, is worded alike."""
        rank = lambda notice: F.struct(F.size(notice["found"]), notice["containment"])
        within = F.size(F.array_except(one["found"], other["found"])) == 0
        return (one["license"] != other["license"]) & within & (rank(other) > rank(one))

    best = F.max_by(F.struct("license", "containment", "found"), "containment").alias("best")
    # One for each notice at most, however often a document repeats it.
    of_document = F.collect_list(F.struct("best.*", "first_word")).alias("all")
    own = F.filter("all", lambda one: ~F.exists("all", lambda other: variant(one, other)))
    return (
        verified.where(F.col("containment") >= MIN_CONTAINMENT)
        .groupBy("id", "notice")
        .agg(best, F.min("first_word").alias("first_word"))
        .groupBy("id")
        .agg(of_document)
        .select("id", F.explode(own).alias("notice"))
        .select("id", "notice.*")
        .groupBy("id", "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )
