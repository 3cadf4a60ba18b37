"""Toxic spans and document scores from a linear-chain tagger.

Training starts from documents marked toxic or clean.  Words of toxic
documents whose stem is significantly tied to that mark become the labelled
toxic tokens; all other words are clean.  The tagger learns from those tokens
and generalises by affixes.  A document's score weighs its most toxic word
against how many toxic words are expected in it, in all and per word; its
offending spans are runs of words that are more likely toxic than not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.crf import BUCKETS, PREFIX, Tagger, Words, features, fit, tag, words_of
from lotwise.llm.samples import labelled_sample
from lotwise.llm.text import text_function

# Documents of each mark that the tagger is fitted on, about.
SAMPLE_PER_MARK = 2000
# Texts in one training step.
TEXTS_PER_STEP = 250
# Shortest prefix, in bytes, that can mark a word as toxic.
STEM_BYTES = 3
# How strongly the score's weights are held to those of the most toxic word alone.
RIDGE = 0.02
RESULT = "toxicity:double,toxic_spans:array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    """A tagger with labels clean and toxic, and the weights that turn its findings into a document's score."""

    tagger: Tagger
    weights: np.ndarray


def fit_toxicity(labelled: DataFrame, per_mark: int = SAMPLE_PER_MARK) -> ToxicityModel:
    """Fit a model to rows of ``id``, ``text`` and ``label`` (1 toxic, 0 clean).

    It is fitted where the job starts, on a sample of about ``per_mark``
    documents of each mark: the tagger on four fifths of it, the document
    score on the rest.
    """
    sample = labelled_sample(labelled, per_mark)
    steps, held_out = [], []
    for start, take in [(k, i) for k in range(5) for i in range(0, len(sample[k::5]), TEXTS_PER_STEP)]:
        part = sample[start::5][take : take + TEXTS_PER_STEP]
        words = words_of(pa.array([t for t, _, _ in part], pa.string()))
        marks, weights = np.array([m for _, m, _ in part], bool), np.array([w for _, _, w in part])
        (held_out if start == 4 else steps).append((words, marks, weights))
    telling = _telling_stems(steps)
    toxic = [(telling[_stems(features(w.forms))].any(axis=1)[w.form] & m[w.text]).astype(int) for w, m, _ in steps]
    tagger = fit([(w, t) for (w, _, _), t in zip(steps, toxic, strict=True)], (0, 1))
    return ToxicityModel(tagger, _fit_score(tagger, held_out))


def _findings(words: Words, toxic: np.ndarray, texts: int) -> np.ndarray:
    """What a document's score rests on: its most toxic word and the expected toxic words, in all and per word."""
    most = np.full(texts, 1e-4)
    np.maximum.at(most, words.text, toxic)
    most = np.minimum(most, 1 - 1e-4)
    # Words that are hardly toxic don't add up to a toxic one in a long text.
    expected = np.bincount(words.text, np.where(toxic > 0.1, toxic, 0), texts)
    share = expected / np.maximum(np.bincount(words.text, minlength=texts), 20)
    return np.stack([np.ones(texts), np.log(most / (1 - most)), np.log1p(expected), 100 * share], axis=1)


def _fit_score(tagger: Tagger, held_out: list) -> np.ndarray:
    """Weights of a logistic score, by Newton's method; without both marks, the most toxic word alone decides."""
    prior = np.array([0.0, 1.0, 0.0, 0.0])
    if not held_out or len(np.unique(np.concatenate([m for _, m, _ in held_out]))) < 2:
        return prior
    x = np.concatenate([_findings(w, tag(w, tagger)[:, 1], len(m)) for w, m, _ in held_out])
    y, weight = (np.concatenate([part[i] for part in held_out]).astype(float) for i in (1, 2))
    weight, solved = weight * len(y) / weight.sum(), prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ solved, -30, 30)))
        slope = x.T @ (weight * (y - p)) - RIDGE * (solved - prior)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(4)
        solved = solved + np.linalg.solve(curve, slope)
    return solved


def _stems(rows: np.ndarray) -> np.ndarray:
    """Of a word's features, its longer prefixes and the word itself."""
    return rows[:, STEM_BYTES - 1 : PREFIX + 1]


def _telling_stems(steps: list) -> np.ndarray:
    """Which features occur in so many more toxic than clean documents that chance can't explain one of them."""
    held = np.zeros((2, BUCKETS))
    totals = np.zeros(2)
    for words, marks, _ in steps:
        stems = _stems(features(words.forms))
        pairs = np.unique(words.text.astype(np.int64) * len(stems) + words.form)
        text = pairs // max(1, len(stems))
        seen = np.unique((text[:, None] * BUCKETS + stems[pairs % max(1, len(stems))]).ravel())
        for mark in (0, 1):
            held[mark] += np.bincount(seen[marks[seen // BUCKETS] == mark] % BUCKETS, minlength=BUCKETS)
            totals[mark] += (marks == mark).sum()
    held[:, 0] = 0
    if not totals.all():
        return np.zeros(BUCKETS, bool)
    seen, share = held.sum(axis=0), totals[1] / totals.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * sum(np.where(h > 0, h * np.log(h / (seen * s)), 0) for h, s in ((held[1], share), (held[0], 1 - share)))
    often = held[1] / totals[1] > 10 * held[0] / totals[0]
    return often & (ratio > 2 * np.log(max(2, (seen > 0).sum())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to every row.

    Spans are character offsets into the text, end exclusive, with the highest
    probability in them.  NULL texts and texts without words score 0 and have
    no spans.  Columns already named so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = text_function(lambda texts: _scored(texts, shared.value), f"struct<{RESULT}>")
    kept = docs.drop("toxicity", "toxic_spans")
    scored = kept.select(F.struct(*[kept[f"`{c}`"] for c in kept.columns]).alias("row"), score(kept[text_column]).alias("found"))
    return scored.select("row.*", "found.*")


def _scored(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    words = words_of(texts)
    toxic = tag(words, model.tagger)[:, 1]
    chance = 1 / (1 + np.exp(-np.clip(_findings(words, toxic, len(texts)) @ model.weights, -30, 30)))
    scores = np.where(np.bincount(words.text, minlength=len(texts)) > 0, chance, 0)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    hits = np.flatnonzero(toxic >= 0.5)
    for text in np.unique(words.text[hits]).tolist():
        places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", texts[text].as_py())]
        previous = None
        for hit in hits[words.text[hits] == text].tolist():
            at, p = int(words.at[hit]), float(toxic[hit])
            if previous is not None and at == previous + 1:
                spans[text][-1] = {"start": spans[text][-1]["start"], "end": places[at][1], "score": max(p, spans[text][-1]["score"])}
            else:
                spans[text].append({"start": places[at][0], "end": places[at][1], "score": p})
            previous = at
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, kind)], names=["toxicity", "toxic_spans"])


def drop_toxic(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows that score below ``threshold``, without the score columns."""
    return scored.where(F.col("toxicity") < threshold).drop("toxicity", "toxic_spans")
