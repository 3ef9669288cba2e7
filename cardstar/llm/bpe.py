"""Byte-pair encoding and decoding of whole texts by tree concatenation.

A long text is halved, again and again, wherever the middle falls.  The leaves
are encoded on their own; then neighbours are joined, and a window around each
join is encoded anew and grown until it agrees with both sides.  A leaf cut in
the middle of a word keeps its open ends, so the window is the word across the
join; in a text without white space, where that word may be huge, the window
grows token by token from the join instead.

The tokenizer must drop white space between words, which is checked when it is
loaded.  Words repeat, so each task remembers the ids of the first ones it meets.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

LEAF_CHARS = 4096
#: A word longer than this is itself encoded by halves.
WORD_CHARS = 1024
WINDOW_CHARS = 64
REMEMBERED_WORDS = 200_000
ROWS_AT_ONCE = 256


class Part(NamedTuple):
    """A slice of a text: its first and last words stay open where the slice cuts them.

    ``ids`` is None while the slice is a single open word (``head``).
    """

    head: str
    ids: list[bytes] | None
    tail: str


class WordEncoder:
    """Encodes and decodes texts exactly as the tokenizer in ``path`` does with whole texts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._whole("a b") != self._whole("a") + self._whole(" b\n"):
            raise ValueError(f"{path}: the tokenizer keeps white space; only those that drop it are supported")
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = np.array([self.tokenizer.id_to_token(i) for i in range(size)], object)
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() takes these for white space, the tokenizer does not
            return np.array(self._whole(text), "<u4")
        level = [self._leaf(text[i : i + LEAF_CHARS]) for i in range(0, len(text), LEAF_CHARS)]
        while len(level) > 1:
            level = [self._join(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        if not level:
            return np.zeros(0, "<u4")
        part = level[0]
        pieces = self._words([part.head] if part.head else [])
        if part.ids is not None:
            pieces += part.ids + self._words([part.tail] if part.tail else [])
        return np.frombuffer(b"".join(pieces), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokenizer's ``decode`` returns for these ids, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _leaf(self, text: str) -> Part:
        words = text.split()
        if not words:
            return Part("", [], "")
        head = "" if text[0].isspace() else words[0]
        tail = "" if text[-1].isspace() else words[-1]
        if len(words) == 1 and head and tail:
            return Part(head, None, "")
        return Part(head, self._words(words[bool(head) : len(words) - bool(tail)]), tail)

    def _join(self, left: Part, right: Part) -> Part:
        """Encode anew the word that the cut may have split; beyond it both sides agree."""
        if left.ids is None and right.ids is None:
            return Part(left.head + right.head, None, "")
        if left.ids is None:
            return Part(left.head + right.head, right.ids, right.tail)
        if right.ids is None:
            return Part(left.head, left.ids, left.tail + right.head)
        across = left.tail + right.head
        left.ids.extend(self._words([across] if across else []))
        left.ids.extend(right.ids)
        return Part(left.head, left.ids, right.tail)

    def _words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        if None not in found:
            return found
        new = list({w for w, ids in zip(words, found) if ids is None})
        short = [w for w in new if len(w) <= WORD_CHARS]
        encoded = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
        fresh = {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(short, encoded, strict=True)}
        if len(self.known) < REMEMBERED_WORDS:  # frequent words come early
            self.known |= fresh
        fresh |= {w: self.unsplit(w).tobytes() for w in new if len(w) > WORD_CHARS}
        return [fresh[w] if ids is None else ids for w, ids in zip(words, found)]

    def unsplit(self, word: str) -> np.ndarray:
        """Ids of one long run without white space, encoded by halves."""
        cuts = [*range(0, len(word), WORD_CHARS), len(word)]
        leaves = self.tokenizer.encode_batch([word[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        # A row for each token: start, end, id.
        level = [(a, b, self._spans(e, a)) for a, b, e in zip(cuts, cuts[1:], leaves)]
        while len(level) > 1:
            joined = [self._meet(word, level[i], level[i + 1]) for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(joined) * 2 :]
        return level[0][2][:, 2].astype("<u4")

    @staticmethod
    def _spans(found, start: int) -> np.ndarray:
        spans = np.array(found.offsets, np.int64).reshape(-1, 2) + start
        return np.column_stack([spans, np.array(found.ids, np.int64)])

    def _meet(self, word: str, left: tuple, right: tuple) -> tuple:
        """Grow the window until a run of its tokens equals the left side's and another the right side's."""
        (start, cut, before), (_, end, after) = left, right
        reach = WINDOW_CHARS
        while True:
            a, b = max(start, cut - reach), min(end, cut + reach)
            window = self._spans(self.tokenizer.encode(word[a:b], add_special_tokens=False), a)
            i = (0, 0) if a == start else self._agreed(before, window, a, cut, last=False)
            j = (len(after), len(window)) if b == end else self._agreed(after, window, cut, b, last=True)
            if i and j and i[1] <= j[1]:
                return start, end, np.concatenate([before[: i[0]], window[i[1] : j[1]], after[j[0] :]])
            reach *= 2

    @staticmethod
    def _agreed(side: np.ndarray, window: np.ndarray, low: int, high: int, last: bool) -> tuple[int, int] | None:
        """Places just after a run of equal tokens strictly between ``low`` and ``high``, the nearest to the join."""
        inner = [{tuple(t): k for k, t in enumerate(x.tolist()) if low < t[0] < t[1] < high} for x in (side, window)]
        places = sorted((k, inner[1][t]) for t, k in inner[0].items() if t in inner[1])
        runs = [q for p, q in zip(places, places[1:]) if q == (p[0] + 1, p[1] + 1)]
        # Characters of several bytes give tokens of equal spans; a cut must not fall between them.
        runs = [q for q in runs if side[q[0]][1] <= (side[q[0] + 1][0] if q[0] + 1 < len(side) else high)]
        return None if not runs else tuple(x + 1 for x in (runs[0] if last else runs[-1]))


def _with_encoder(docs: DataFrame, tokenizer: str, keep: list[str], text: str, made: StructType, make: Callable[[WordEncoder, str], tuple]) -> DataFrame:
    """Columns ``keep`` and those that ``make`` returns for each text; few rows at a time are held beside their ids."""
    wanted = docs.select(*keep, text)
    types = to_arrow_schema(made).types

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                results = zip(*(make(words, t.as_py() or "") for t in part.column(len(keep))), strict=True)
                columns = [pa.array(c, t) for c, t in zip(results, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], [*keep, *made.names])

    return wanted.mapInArrow(encode, StructType([*wanted.schema.fields[: len(keep)], *made.fields]))


def encode_documents(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with ``ids`` (array<int>) of its whole text.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    A null text is encoded as an empty one, which has no ids.  Rows are
    independent: repeated rows give repeated results.
    """
    made = StructType([StructField("ids", ArrayType(IntegerType()))])
    return _with_encoder(docs, tokenizer, keep, text, made, lambda words, t: (words.encode(t).astype(np.int32),))


def encoding_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``key``, the number of tokens, and SHA-256 digests of the ids and of the decoded text."""

    def digests(words: WordEncoder, text: str) -> tuple:
        ids = words.encode(text)
        decoded = words.decode(ids).encode("utf-8", "surrogatepass")
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    made = StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return _with_encoder(docs, tokenizer, [key], text, made, digests)
