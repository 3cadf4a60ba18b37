"""Language of each word in code-switched text, and of whole documents.

A linear-chain tagger gives every word a probability for each language it has
learned; neighbouring words support each other, so a foreign passage inside a
document comes out as a run of its own.  A document's language is the one that
most of its words are expected to be in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwise.llm.crf import Tagger, fit, tag, words_of
from lotwise.llm.samples import labelled_sample
from lotwise.llm.text import text_slices

# Documents of each language that the tagger is fitted on, about.
SAMPLE_PER_LANGUAGE = 600
TEXTS_PER_STEP = 250
UNKNOWN = "und"
RESULT = "language string, language_score double, languages array<struct<first_word:int,words:int,language:string>>"


def fit_language(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Tagger:
    """Fit a tagger to rows of ``id``, ``text`` and ``label`` (the language).

    Every word counts as being in its document's language.  It is fitted where
    the job starts, on a sample of about ``per_language`` documents of each.
    """
    sample = labelled_sample(labelled, per_language)
    languages = tuple(sorted({label for _, label, _ in sample}))
    if not languages:
        return fit([], (UNKNOWN,))
    steps = []
    for i in range(0, len(sample), TEXTS_PER_STEP):
        part = sample[i : i + TEXTS_PER_STEP]
        words = words_of(pa.array([t for t, _, _ in part], pa.string()))
        steps.append((words, np.array([languages.index(label) for _, label, _ in part])[words.text]))
    return fit(steps, languages)


def identify_language(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Add ``language``, ``language_score`` and ``languages`` to every row.

    The score is the expected share of words in the language.  ``languages``
    lists runs of words that are likeliest in one language.  Texts that are
    NULL or hold no letter give ``und``, 0 and no runs.  Columns already named
    so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    added = docs.sparkSession.createDataFrame([], RESULT).schema
    kept = docs.drop(*added.names)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column):
                yield _identified(part, text_column, shared.value)

    return kept.mapInArrow(identify, type(added)([*kept.schema.fields, *added.fields]))


def _identified(part: pa.RecordBatch, text_column: str, tagger: Tagger) -> pa.RecordBatch:
    words = words_of(part.column(text_column))
    chances = tag(words, tagger)
    worded = np.flatnonzero(pc.greater(pc.binary_length(words.forms), 0).to_numpy(zero_copy_only=False)[words.form])
    text, chances = words.text[worded], chances[worded]
    total = np.stack([np.bincount(text, chances[:, k], part.num_rows) for k in range(len(tagger.labels))], axis=1)
    found = total.sum(axis=1)
    best = total.argmax(axis=1)
    score = np.where(found > 0, total.max(axis=1) / np.maximum(found, 1e-9), 0).clip(0, 1)
    names = np.array([*tagger.labels, UNKNOWN], object)

    likeliest = chances.argmax(axis=1)
    starts = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(likeliest, prepend=-1)) if len(text) else np.zeros(0, int)
    sizes = np.diff(starts, append=len(text))
    runs = pa.StructArray.from_arrays(
        [pa.array(words.at[worded][starts].astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(names[likeliest[starts]], pa.string())],
        names=["first_word", "words", "language"],
    )
    ends = np.concatenate([[0], np.cumsum(np.bincount(text[starts], minlength=part.num_rows))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [*part.columns, pa.array(names[np.where(found > 0, best, len(names) - 1)], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), runs)],
        names=[*part.schema.names, "language", "language_score", "languages"],
    )
