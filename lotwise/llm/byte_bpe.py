"""Byte-level BPE encoding and decoding of whole document texts.

Exact merge results in time linear in the text.  A piece of text is encoded
by taking the longest vocabulary entry at each position (Aho-Corasick over
the bytes read as Latin-1 characters) and stepping back to shorter entries
whenever two neighbouring tokens could not stand side by side after merging.
Whether a pair can stand is decided once and remembered.

The vocabulary is a rank file as the ``tiktoken`` library reads it.  It is
read where the job starts and broadcast; its size is that of the file.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import text_slices

# How text is cut into pieces; merges never cross a cut.  Unicode White_Space
# is spelled out because Python's \s also holds four control characters.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Largest vocabulary file, in bytes, that is sent to every executor.
MAX_VOCABULARY_BYTES = 64 << 20
# Remembered pieces and pairs in one Python worker; beyond it they are worked out anew.
MEMO_ENTRIES = 300_000
# Longest piece, in characters, worth remembering.
MEMO_PIECE_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and the two tokens each one was last merged from.

    ``left[i]`` and ``right[i]`` are -1 for single bytes.
    """

    tokens: tuple[bytes, ...]
    left: tuple[int, ...]
    right: tuple[int, ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: per line a base64 token and its rank, ranks from 0 without gaps."""
    with open(path, "rb") as lines:
        content = lines.read(MAX_VOCABULARY_BYTES + 1)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines()) if t}
    return vocabulary_from_ranks(ranks)


def vocabulary_from_ranks(ranks: dict[bytes, int]) -> Vocabulary:
    """Find, rank by rank, which two earlier tokens each token is merged from."""
    tokens = tuple(sorted(ranks, key=ranks.__getitem__))
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("token ranks must run from 0 without gaps")
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("every single byte must be a token")
    left, right = [-1] * len(tokens), [-1] * len(tokens)
    pairs = PairRule(left, right)
    for rank, token in enumerate(tokens):
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
            if a < rank and b < rank and pairs.stands(a, b):
                left[rank], right[rank] = a, b
                pairs.merged[a, b] = rank
                break
        else:
            if len(token) > 1:
                raise ValueError(f"token {token!r} can't be merged from two earlier tokens")
    return Vocabulary(tokens, tuple(left), tuple(right))


class PairRule:
    """Decides whether two tokens can be neighbours in a fully merged piece."""

    def __init__(self, left, right) -> None:
        self.left, self.right = left, right
        self.merged = {(a, b): i for i, (a, b) in enumerate(zip(left, right, strict=True)) if a >= 0}

    def stands(self, a: int, b: int) -> bool:
        """True if merging the bytes of ``a`` and ``b`` together keeps the cut between them.

        The tokens that touched the cut while merging went on are the right
        edges of ``a`` and the left edges of ``b``.  The cut is lost when two
        of them existed together and their own merge came first: strictly
        before the left one was used up, and no later than the right one was,
        as equal merges are applied from the left.
        """
        a_until = b_until = len(self.left)
        while True:
            joined = self.merged.get((a, b))
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            # Undo the later of the two merges that made the edge tokens.
            if self.left[a] >= 0 and (a > b or self.left[b] < 0):
                a_until, a = a, self.right[a]
            elif self.left[b] >= 0:
                b_until, b = b, self.left[b]
            else:
                return True


class Encoder:
    """Encodes text to packed little-endian unsigned 32-bit ids, piece by piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.tokens = vocabulary.tokens
        self.rank = {t: i for i, t in enumerate(self.tokens)}
        self.rule = PairRule(vocabulary.left, vocabulary.right)
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = _Pieces(self)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece, by longest matches with steps back."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        chars, size = piece.decode("latin-1"), len(piece)
        dead = bytearray(size + 1)  # positions from which the rest can't be encoded
        ids: list[int] = []
        at, token = 0, self.longest(chars, 0)
        while True:
            end = at + len(self.tokens[token])
            if not dead[end] and (not ids or self.stands(ids[-1], token)):
                ids.append(token)
                if end == size:
                    return ids
                at, token = end, self.longest(chars, end)
                continue
            shorter = self.shorter(token)
            while shorter is None:
                dead[at] = 1
                token = ids.pop()
                at -= len(self.tokens[token])
                shorter = self.shorter(token)
            token = shorter

    def longest(self, chars: str, start: int) -> int:
        return next(self.automaton.iter_long(chars, start))[1]

    @lru_cache(maxsize=MEMO_ENTRIES)
    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        text = self.tokens[token]
        return next((self.rank[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.rank), None)

    def stands(self, a: int, b: int) -> bool:
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= MEMO_ENTRIES:
                self.pairs.clear()
            known = self.pairs[a, b] = self.rule.stands(a, b)
        return known

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class _Pieces(dict):
    """Packed ids by piece, bounded in entries."""

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MEMO_PIECE_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[piece] = packed
        return packed


# The encoder of this Python worker, kept from task to task.
_ENCODERS: dict[str, Encoder] = {}


def _encoder(key: str, vocabulary) -> Encoder:
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary.value)
    return _ENCODERS[key]


def _key(vocabulary: Vocabulary) -> str:
    return f"{len(vocabulary.tokens)}-{hash(vocabulary.tokens)}"


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of column ``text`` to every row as binary column ``ids``.

    The binary holds one little-endian unsigned 32-bit integer for each token
    (``numpy.frombuffer(value, "<u4")``).  NULL and empty texts give an empty
    value.  A column already named ``ids`` is replaced.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(vocabulary), _key(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            for part in text_slices(batch, text):
                packed = [encoder.encode(t) if t else b"" for t in part.column(text).to_pylist()]
                yield _with_column(part, ids, pa.array(packed, pa.binary()))

    kept = docs.drop(ids)
    schema = kept.withColumn(ids, F.lit(b"")).schema
    return kept.mapInArrow(encode, schema)


def decode_documents(
    encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """Add the bytes that column ``ids`` stands for as binary column ``decoded``.

    NULL ids give an empty value.  A column already named ``decoded`` is replaced.
    """
    shared, key = encoded.sparkSession.sparkContext.broadcast(vocabulary), _key(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            for part in text_slices(batch, ids):
                texts = [encoder.decode(v) if v else b"" for v in part.column(ids).to_pylist()]
                yield _with_column(part, decoded, pa.array(texts, pa.binary()))

    kept = encoded.drop(decoded)
    schema = kept.withColumn(decoded, F.lit(b"")).schema
    return kept.mapInArrow(decode, schema)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])
