"""Linear-chain conditional random field over the words of texts.

A word's score for a label is the sum of learned weights of its features:
prefixes, suffixes, inner letter trigrams and the word itself, hashed to a
fixed table.  Learned transitions tie neighbouring words together, and
forward-backward gives each word's label probabilities.  Scores are worked
out once per distinct word of a slice of texts and chains advance side by
side in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows of the weight table; row 0 belongs to features a word is too short for.
BUCKETS = 1 << 19
PREFIX, SUFFIX, TRIGRAMS = 8, 5, 8
# Words that one chain holds at most; longer texts continue in a new chain.
CHAIN_WORDS = 128


@dataclass
class Tagger:
    """Learned weights: word features x labels, label x next label, first label."""

    labels: tuple
    weights: np.ndarray
    transitions: np.ndarray
    first: np.ndarray


@dataclass
class Words:
    """The words of some texts: distinct forms and where each occurs.

    ``forms`` are lower-cased and hold letters only, unless asked otherwise,
    so a word without letters is empty.  ``text`` and ``at`` give each word's text and its place there.
    """

    forms: pa.Array
    form: np.ndarray
    text: np.ndarray
    at: np.ndarray


def words_of(texts: pa.Array, left_out: str = r"[^\p{L}]+") -> Words:
    """Split texts at ASCII white space; NULL texts have no words.

    Characters that match ``left_out`` are no part of a word's form.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    split = pc.ascii_split_whitespace(texts)
    flat, text = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(flat), 0)
    flat, text = flat.filter(filled), text.filter(filled).to_numpy()
    coded = flat.dictionary_encode()
    forms = pc.utf8_lower(pc.replace_substring_regex(coded.dictionary, left_out, ""))
    at = np.arange(len(text)) - np.searchsorted(text, text)
    return Words(forms.cast(pa.string()), coded.indices.to_numpy(), text, at)


def features(forms: pa.Array) -> np.ndarray:
    """Table rows of each word's features: prefixes from the shortest, the whole word, the rest."""
    count = len(forms)
    if not count:
        return np.zeros((0, PREFIX + 1 + SUFFIX + TRIGRAMS), np.int32)
    _, offsets, data = forms.buffers()
    ends = np.frombuffer(offsets, np.int32)[forms.offset : forms.offset + count + 1].astype(np.int64)
    letters = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
    size = np.diff(ends)
    take = lambda start, i: letters[np.clip(start + i, 0, len(letters) - 1)].astype(np.uint64) + np.uint64(1)
    # Each feature's column lies together in memory.
    out = np.zeros((PREFIX + 1 + SUFFIX + TRIGRAMS, count), np.int32)
    columns = iter(out)

    def add(state: np.ndarray, kind: int, present: np.ndarray) -> None:
        mixed = (state + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        row = (mixed >> np.uint64(33)) % np.uint64(BUCKETS - 1) + np.uint64(1)
        np.copyto(next(columns), row, where=present, casting="unsafe")

    step = np.uint64(0x100000001B3)
    start, stop = ends[:-1], ends[1:]
    state = np.zeros(count, np.uint64)
    for i in range(PREFIX):
        state = (state ^ take(start, i)) * step
        add(state, 1, size > i)
    # The whole word: its first and last bytes and its length tell it from others.
    whole = state.copy()
    state = np.zeros(count, np.uint64)
    endings = []
    for i in range(PREFIX):
        state = (state ^ take(stop, -1 - i)) * step
        endings.append(state)
    add((whole ^ (endings[-1] >> np.uint64(7))) * step + size.astype(np.uint64), 2, size > 0)
    for i in range(SUFFIX):
        add(endings[i], 3, size > i)
    for i in range(TRIGRAMS):
        three = (take(start, i) << np.uint64(16)) + (take(start, i + 1) << np.uint64(8)) + take(start, i + 2)
        add(three * step, 4, size > i + 2)
    return out.T


class Chains:
    """Runs forward-backward for all chains of a slice at once."""

    def __init__(self, words: Words) -> None:
        chain_start = words.at % CHAIN_WORDS == 0
        self.chain = np.cumsum(chain_start) - 1
        self.step = words.at % CHAIN_WORDS
        self.sizes = np.bincount(self.chain, minlength=1)

    def probabilities(self, scores: np.ndarray, tagger: Tagger, pairs: np.ndarray | None = None) -> np.ndarray:
        """Label probabilities of each word; ``pairs``, if given, gains the expected transitions."""
        steps, chains, labels = int(self.sizes.max()), len(self.sizes), scores.shape[1]
        emitted = np.ones((steps, chains, labels), np.float32)
        emitted[self.step, self.chain] = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(tagger.transitions).astype(np.float32)
        scaled = lambda x: x / x.sum(axis=-1, keepdims=True)
        forward = np.empty_like(emitted)
        forward[0] = scaled(np.exp(tagger.first).astype(np.float32) * emitted[0])
        for t in range(1, steps):
            forward[t] = scaled((forward[t - 1] @ move) * emitted[t])
        behind = np.ones((chains, labels), np.float32)
        out = forward.copy()
        for t in range(steps - 2, -1, -1):
            inside = (self.sizes > t + 1)[:, None]
            ahead = emitted[t + 1] * behind
            if pairs is not None:
                joint = forward[t][:, :, None] * move * ahead[:, None, :] * inside[:, :, None]
                pairs += (joint / np.maximum(joint.sum(axis=(1, 2), keepdims=True), 1e-30)).sum(axis=0)
            behind = np.where(inside, scaled(ahead @ move.T), 1)
            out[t] *= behind
        return scaled(out)[self.step, self.chain]


def tag(words: Words, tagger: Tagger) -> np.ndarray:
    """Probability of each label for each word."""
    if not len(words.form):
        return np.zeros((0, len(tagger.labels)), np.float32)
    return Chains(words).probabilities(_form_scores(features(words.forms), tagger)[words.form], tagger)


def _form_scores(rows: np.ndarray, tagger: Tagger) -> np.ndarray:
    scores = np.zeros((len(rows), len(tagger.labels)), np.float32)
    for column in rows.T:
        scores += tagger.weights[column]
    return scores


def fit(batches: list[tuple[Words, np.ndarray]], labels: tuple, rounds: int = 4, rate: float = 0.3) -> Tagger:
    """Learn a tagger from words with known label numbers, by adaptive gradient steps."""
    size = len(labels)
    tagger = Tagger(labels, np.zeros((BUCKETS, size), np.float32), np.zeros((size, size)), np.zeros(size))
    seen = [np.full(x.shape, 1e-6, np.float32) for x in (tagger.weights, tagger.transitions, tagger.first)]

    def move(weights: np.ndarray, gradient: np.ndarray, seen: np.ndarray) -> None:
        seen += gradient**2
        weights += rate * gradient / np.sqrt(seen)

    prepared = [(w, features(w.forms), Chains(w), np.eye(size, dtype=np.float32)[y]) for w, y in batches if len(y)]
    for _ in range(rounds):
        for words, rows, chains, truth in prepared:
            expected = np.zeros((size, size))
            scores = _form_scores(rows, tagger)[words.form]
            missed = truth - chains.probabilities(scores, tagger, expected)
            follows = chains.step[1:] > 0
            found = truth[:-1][follows].T @ truth[1:][follows]
            for k in range(size):
                by_form = np.bincount(words.form, missed[:, k], minlength=len(rows))
                gradient = np.bincount(rows.ravel(), np.repeat(by_form, rows.shape[1]), minlength=BUCKETS)
                gradient[0] = 0
                move(tagger.weights[:, k], gradient / len(truth), seen[0][:, k])
            move(tagger.transitions, (found - expected) / len(truth), seen[1])
            move(tagger.first, missed[chains.step == 0].mean(axis=0), seen[2])
    return tagger
