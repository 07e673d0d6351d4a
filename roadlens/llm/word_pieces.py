"""SentencePiece ids of texts, and texts from ids, with vectorised merge rounds.

Byte-pair encoding joins, again and again, the neighbouring pair whose joint piece ranks best
in the vocabulary, the leftmost first.  Here all new words of many texts are merged together:
their symbols lie in one flat numpy array, each round finds every word's best pair rank with a
segmented minimum, merges its leftmost occurrences at once, and closes the gaps, until no
word has a pair left.  Words recur, so each worker remembers the ids of those it has met.

No piece of a fitting vocabulary reaches from a word into the space behind it, nor across a
line feed; texts are cut there.  A model of another kind is refused when it is loaded.

Defined results: a null or empty text has the begin and end id only; every other row, repeated
or without an id, keeps its own result; an empty table stays empty.
"""

from __future__ import annotations

import codecs
import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words whose ids a Python worker remembers, and texts whose words are looked up together.
REMEMBERED, TOGETHER = 500_000, 512

_SPACE = "▁"
_CUT = re.compile(r"\n[^ \n]*| +[^ \n]*")
#: Rank of a pair that forms no piece.
_NO_PAIR = np.iinfo(np.int64).max

codecs.register_error("piece_bytes", lambda error: ("�", error.start + 1))


class PieceTokenizer:
    """Encodes and decodes with the vocabulary of a SentencePiece byte-pair model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        kept_as_written = library.normalize("ﬁ  ½ ") == "▁ﬁ▁▁½▁"
        cut_safely = not any(_SPACE in pieces[i].lstrip(_SPACE) or "\n" in pieces[i] for i in plain)
        in_bytes = {pieces[i]: i for i in range(size) if library.is_byte(i)}
        if not kept_as_written or not cut_safely or len(in_bytes) != 256 or any(library.is_unused(i) for i in plain):
            raise ValueError("Only byte-pair models with byte pieces that keep texts as written are supported")

        self.begin, self.end = (np.array([i], dtype="<u4").tobytes() for i in (library.bos_id(), library.eos_id()))
        self._byte_ids = np.array([in_bytes[f"<0x{b:02X}>"] for b in range(256)])
        numbers = {pieces[i]: i for i in plain}
        for char in sorted(set().union(*numbers) - numbers.keys()):
            numbers[char] = size + len(numbers)  # only ever a part of longer pieces
        self._size, self._strange = size, max(numbers.values()) + 1
        self._of_char = np.full(0x110000, self._strange)
        for piece, number in numbers.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = number
        self._of_char[ord(" ")] = self._of_char[ord(_SPACE)]

        scores = {i: library.get_score(i) for i in plain}
        rank = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for i in plain:
            piece = pieces[i]
            for cut in range(1, len(piece)):
                left, right = numbers.get(piece[:cut]), numbers.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank[scores[i]], i)
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._pair_rank, self._pair_piece = np.array([pairs[p] for p in self._pairs.tolist()], dtype=np.int64).reshape(-1, 2).T

        self._text = [piece.replace(_SPACE, " ").encode() for piece in pieces]
        for i in range(size):
            if library.is_control(i):
                self._text[i] = b""
            elif library.is_unknown(i):
                self._text[i] = " ⁇ ".encode()
        for value, i in enumerate(self._byte_ids.tolist()):
            self._text[i] = bytes([value])
        self._spaced = {i for i in plain if pieces[i].startswith(_SPACE)}
        self._silent = {i for i in range(size) if library.is_control(i)}
        self._known: dict[str, bytes] = {}

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the piece that it forms."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._pair_rank[at], _NO_PAIR), self._pair_piece[at]

    def _merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words, and the place of each one's first character."""
        at, done = np.arange(len(symbols)), []
        rank, piece = np.full(len(symbols), _NO_PAIR), np.zeros(len(symbols), dtype=np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            # Pairs of a symbol with the next one, where a merge has changed either.
            changed = changed[(changed >= 0) & (changed < len(symbols))]
            inside = changed[:-1] if len(changed) and changed[-1] == len(symbols) - 1 else changed
            rank[changed] = _NO_PAIR
            inside = inside[word[inside] == word[inside + 1]]
            rank[inside], piece[inside] = self._join(symbols[inside], symbols[inside + 1])

            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            over = best == _NO_PAIR
            if over.any():
                done.append((at[over], symbols[over]))
                symbols, word, at, rank, piece, best = (a[~over] for a in (symbols, word, at, rank, piece, best))
                if not len(symbols):
                    break
            picked = self._leftmost(np.flatnonzero(rank == best), symbols, word, best, piece)
            symbols[picked] = piece[picked]
            stays = np.ones(len(symbols), dtype=bool)
            stays[picked + 1] = False
            now = (np.cumsum(stays) - 1)[picked]
            symbols, word, at, rank, piece = (a[stays] for a in (symbols, word, at, rank, piece))
            changed = np.unique(np.concatenate([now - 1, now]))
        places, symbols = (np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in (list(zip(*done, strict=True)) or ([], [])))
        order = np.argsort(places)
        return symbols[order], places[order]

    def _leftmost(self, picked, symbols, word, best, piece) -> np.ndarray:
        """Those of the best pairs that one-by-one merging from the left would merge in a row.

        Of overlapping pairs the left one counts.  Where a merge forms a pair that ranks as
        well or better, that one comes next, so later occurrences in the word must wait.
        """
        place = np.arange(len(picked))
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(picked) != 1), place, 0))
        picked = picked[(place - run) % 2 == 0]
        if len(picked) < 2 or not (word[picked[1:]] == word[picked[:-1]]).any():
            return picked
        made, limit, last = piece[picked], best[picked], len(symbols) - 1
        before, after = np.maximum(picked - 1, 0), np.minimum(picked + 2, last)
        left = symbols[before]
        follows = np.append(False, picked[1:] - picked[:-1] == 2)
        left[follows] = made[np.flatnonzero(follows) - 1]
        early = (picked > 0) & (word[before] == word[picked]) & (self._join(left, made)[0] <= limit)
        early |= (picked + 2 <= last) & (word[after] == word[picked]) & (self._join(made, symbols[after])[0] <= limit)
        waits = np.cumsum(early) - early
        own = np.append(True, word[picked[1:]] != word[picked[:-1]])
        return picked[waits == np.maximum.accumulate(np.where(own, waits, 0))]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; a space comes before each that doesn't begin with a line feed."""
        if not words:
            return
        whole = [word if word.startswith("\n") else " " + word for word in words]
        points = np.frombuffer("".join(whole).encode("utf-32-le"), dtype="<u4")
        word = np.repeat(np.arange(len(whole)), np.fromiter(map(len, whole), np.int64, len(whole)))
        symbols, places = self._merged(self._of_char[points], word)
        # A character outside the vocabulary becomes the ids of its bytes.
        strange = symbols >= self._size
        chars = points[places[strange]]
        width = np.ones(len(symbols), dtype=np.int64)
        width[strange] = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        ids = np.repeat(symbols, width)
        ids[np.repeat(strange, width)] = self._byte_ids[np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)]
        ends = np.cumsum(np.bincount(np.repeat(word[places], width), minlength=len(words)))
        data, begin = ids.astype("<u4").tobytes(), 0
        for key, end in zip(words, (4 * ends).tolist(), strict=True):
            self._known[key] = data[begin:end]
            begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, begin and end id included, as little-endian 32-bit integers."""
        split = [self._words(text) for text in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set().union(*split)
        self._learn(list(new))
        return [b"".join([self.begin, *map(self._known.__getitem__, words), self.end]) for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(_SPACE, " ")
        single = text.replace("\n", " \n")
        if single[0] != " " and "  " not in single:
            return single.split(" ")
        return [word[1:] if word[0] == " " else word for word in _CUT.findall(" " + text)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        ids = ids.tolist()
        text = b"".join(map(self._text.__getitem__, ids)).decode("utf-8", "piece_bytes")
        first = next((i for i in ids if i not in self._silent), None)
        return text[1:] if first in self._spaced else text


@functools.lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def _in_slices(work):
    """Run ``work(tokenizer, values)`` on a column, some rows at a time, and replace the column."""

    def task(model: bytes, source: str, result: str, kind: pa.DataType):
        def run(batches):
            for whole in batches:
                for at in range(0, len(whole), TOGETHER):
                    batch = whole.slice(at, TOGETHER)
                    made = pa.array(work(_tokenizer(model), batch[source].to_pylist()), kind)
                    others = [name for name in batch.schema.names if name != source]
                    yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), made], [*others, result])

        return run

    return task


_encoded = _in_slices(lambda tokenizer, texts: tokenizer.encode([text or "" for text in texts]))
_decoded = _in_slices(lambda tokenizer, rows: [None if row is None else tokenizer.decode(np.frombuffer(row, dtype="<u4")) for row in rows])


def _replaced(df: DataFrame, source: str, result: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(field for field in df.schema.fields if field.name != source), T.StructField(result, kind)])


def read_model(path: str) -> bytes:
    """A model file; it travels with the tasks, so executors need no copy."""
    with open(path, "rb") as file:
        return file.read()


def with_ids(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, 32-bit integers in little-endian order, in place of ``text``."""
    docs = docs.drop("ids") if text != "ids" else docs
    return docs.mapInArrow(_encoded(model, text, "ids", pa.binary()), _replaced(docs, text, "ids", T.BinaryType()))


def with_texts(rows: DataFrame, model: bytes, ids: str = "ids", keep_ids: bool = False) -> DataFrame:
    """``rows`` with ``text``, decoded from ``ids``, which go unless ``keep_ids``."""
    rows = rows.drop("text") if ids != "text" else rows
    if keep_ids:
        rows, ids = rows.withColumn("_coded", F.col(ids)), "_coded"
    return rows.mapInArrow(_decoded(model, ids, "text", pa.string()), _replaced(rows, ids, "text", T.StringType()))
