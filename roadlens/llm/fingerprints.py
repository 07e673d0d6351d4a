"""Document fingerprints from prefix polynomial hashes.

A prefix array holds, for every position, the polynomial hash of all characters before it.
Two lookups then give the hash of any span, so spans of any length compare in constant time
and the longest stretch that two texts share from given places is found by binary search.
Hashes are taken modulo two primes, about 62 bits together.

A fingerprint is text: the length, the hash of the whole, and the smallest span hashes of a
span that slides over the whole text.  Content alone chooses these, so an edit changes only the
spans that it touches, and a passage counts wherever it stands.  The likeness of two
fingerprints estimates the share of spans that both texts have in common.

Defined results: a null text counts as empty; equal texts have equal fingerprints and a
likeness of 1; two empty texts are alike, an empty and a full one are not.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadlens.llm.stages import in_id_ranges
from roadlens.llm.wordscan import mix

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (911_382_323, 972_663_749)
#: Characters of the sliding span, the span hashes that a fingerprint keeps, and bytes of each.
SPAN, KEPT, KEPT_BYTES = 16, 128, 6

_MODULI = np.array([[p] for p in PRIMES], dtype=np.uint64)


class _Powers:
    """Powers of one factor per prime, grown on demand."""

    def __init__(self, factors: list[int]):
        self._factors = factors
        self._known = np.ones((2, 1), dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while (known := self._known.shape[1]) < n:
            step = [[pow(f, known, p)] for f, p in zip(self._factors, PRIMES, strict=True)]
            self._known = np.concatenate([self._known, self._known * np.array(step, dtype=np.uint64) % _MODULI], axis=1)
        return self._known[:, :n]


_UP = _Powers(list(BASES))
_DOWN = _Powers([pow(b, -1, p) for b, p in zip(BASES, PRIMES, strict=True)])


class PrefixHashes:
    """Hashes of any span of one text; equal spans have equal hashes wherever they stand."""

    def __init__(self, text: str | None):
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.length = len(codes)
        self._sums = np.zeros((2, self.length + 1), dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * _UP.upto(self.length) % _MODULI, axis=1, out=self._sums[:, 1:])
        self._sums %= _MODULI

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        apart = self._sums[:, end] + _MODULI - self._sums[:, begin]
        first, second = apart * _DOWN.upto(self.length + 1)[:, begin] % _MODULI
        return first << np.uint64(31) | second

    def span(self, begin: int, end: int) -> int:
        return int(self.spans(np.array([begin]), np.array([end]))[0])

    def common_extension(self, begin: int, other: PrefixHashes, other_begin: int) -> int:
        """How many characters both texts share from the two places on."""
        low, high = 0, min(self.length - begin, other.length - other_begin)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(begin, begin + middle) == other.span(other_begin, other_begin + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """``length.hash.spans``: hex, hex, and base64 of the smallest scattered span hashes."""
        kept = self._smallest_spans().astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()
        return f"{self.length:x}.{self.span(0, self.length):016x}.{base64.b64encode(kept).decode()}"

    def _smallest_spans(self) -> np.ndarray:
        """The span slides in before the first character and out after the last, so short texts have spans too."""
        if not self.length:
            return np.zeros(0, dtype=np.uint64)
        last = np.arange(1, self.length + SPAN)
        begin, end = np.maximum(last - SPAN, 0), np.minimum(last, self.length)
        # One prime will do: a chance meeting of two spans hardly moves an estimate.
        sums, prime = self._sums[0], _MODULI[0]
        hashes = mix((sums[end] + prime - sums[begin]) * _DOWN.upto(self.length + 1)[0, begin] % prime)
        few = 4 * KEPT
        smallest = np.unique(np.partition(hashes, few)[:few] if len(hashes) > few else hashes)
        if len(smallest) < KEPT and len(hashes) > few:  # very repetitive text
            smallest = np.unique(hashes)
        return smallest[:KEPT]


def likeness(one: str, other: str) -> float:
    """Share of both texts' spans that the other one has too, from 0 to 1.

    Estimated from the span hashes up to the largest that both fingerprints would hold; exact
    for short texts, and within about 0.1 for long ones.
    """
    (*same, a), (*other_same, b) = one.split("."), other.split(".")
    if same == other_same:
        return 1.0
    a, b = _kept_spans(a), _kept_spans(b)
    reached = min((spans[-1] for spans in (a, b) if len(spans) == KEPT), default=None)
    if reached is not None:
        a, b = ([span for span in spans if span <= reached] for spans in (a, b))
    return 2 * len(set(a) & set(b)) / max(1, len(a) + len(b))


def _kept_spans(packed: str) -> list[bytes]:
    data = base64.b64decode(packed)
    return [data[k : k + KEPT_BYTES] for k in range(0, len(data), KEPT_BYTES)]


def compare_with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare both with the text that follows.

    ``docs`` has ``doc_id`` and ``text``.  Documents follow each other by falling id, rows
    without an id come last, and the first follows the last.  In the edited copy the second
    half of the text, rounded down, gives way to as many characters of the next one.
    ``common_next`` is the exact length of the beginning shared with the next text.

    Texts cross the network once: ids are cut into ranges, and only the first document of
    each range is sent to its neighbour as well.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs, partitions = in_id_ranges(docs, partitions)
    docs = docs.withColumn("part", F.when(F.col("doc_id").isNull(), partitions - 1).otherwise(partitions - 1 - F.col("part")))
    falling = F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1))
    docs = docs.withColumns({"falling": falling, "row": F.xxhash64("text")})
    heads = docs.groupBy("part").agg(F.min(F.struct("falling", "row")).alias("head")).select("part", "head.*")
    heads = sorted(tuple(head) for head in heads.collect())  # one row per range
    closes = [(*head, heads[i - 1][0]) for i, head in enumerate(heads)]
    closes = docs.sparkSession.createDataFrame(closes, "part int, falling long, row long, closes int")
    places = F.array_compact(F.array(F.struct("part", F.lit(False).alias("closing")), F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("part"), F.lit(True).alias("closing")))))
    rows = docs.join(F.broadcast(closes), ["part", "falling", "row"], "left").withColumn("place", F.explode(places))
    rows = rows.select("doc_id", "text", "falling", "row", "place.*").repartitionById(partitions, "part")
    rows = rows.sortWithinPartitions("closing", "falling", "row").select("doc_id", "text", "closing")
    return rows.mapInArrow(_compared, from_arrow_schema(_COMPARED))


def _compared(batches):
    """Compare every row with the one after it; the first closing row only follows."""
    held, done = None, False
    for batch in batches:
        rows = []
        for doc_id, text, closing in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "closing")), strict=True):
            if done:
                break
            text = text or ""
            hashes = PrefixHashes(text)
            following = (doc_id, text, hashes, hashes.fingerprint())
            if held:
                rows.append(_row(*held, *following[1:]))
            held, done = following, closing
        yield pa.RecordBatch.from_pylist(rows, schema=_COMPARED)


def _row(
    doc_id: int | None, text: str, hashes: PrefixHashes, mine: str, following: str, next_hashes: PrefixHashes, next_one: str
) -> dict:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    other = PrefixHashes(edited).fingerprint()
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": mine,
        "edited_fingerprint": other,
        "near_edited": likeness(mine, other),
        "near_next": likeness(mine, next_one),
        "common_next": hashes.common_extension(0, next_hashes, 0),
    }


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("common_next", pa.int64()),
    ]
)
