"""Token ids of a corpus in fixed-width packed blocks.

Every id takes the fewest bits that hold the vocabulary, so the place of any token in a block
is known without reading what comes before, and a block unpacks with a few numpy calls.

File format: a Parquet table, which any store that Spark writes to can hold.  One row is a
block of whole documents: ``part`` and ``block`` give its place in the corpus, ``bits`` the
width, ``doc_ids`` and ``ends`` the documents and where each ends, counted in tokens from the
start of the block, and ``packed`` the ids, lowest bit first.  A block closes once it holds
BLOCK_TOKENS, so only one document can make it longer.

Defined results: a null or empty text is its end token alone; documents are stored by rising
id, those without an id last; equal rows are stored each; an empty table gives no blocks.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.stages import in_id_ranges

BLOCK_TOKENS = 1 << 18
#: Words whose ids a Python worker remembers.
REMEMBERED = 600_000
#: Texts whose words are looked up together.
TOGETHER = 256

BLOCKS = "part int, block int, bits int, n_tokens long, doc_ids array<long>, ends array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    grid = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(grid.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from place ``first`` on, reading only their own bytes."""
    begin, end = first * bits, (first + count) * bits
    data = np.frombuffer(packed, dtype=np.uint8)[begin // 8 : -(-end // 8)]
    if bits in (8, 16, 32):
        return data.view(f"<u{bits // 8}").astype(np.uint32)
    grid = np.unpackbits(data, bitorder="little")[begin % 8 :][: end - begin].reshape(count, bits)
    return grid @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across a space.

    Words repeat, so each is given to the tokenizer once and its ids are remembered.
    """

    _MARK = "\x01"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # Words of letters alone are one piece each, which needs no search for pieces.
        self._letters = Tokenizer.from_str(definition)
        self._letters.normalizer = normalizers.Lowercase()
        by_byte = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), by_byte])
        self._known: dict[str, bytes] = {}

    def _learn(self, tokenizer, words: list[str]) -> None:
        if not words:
            return
        text = f" {self._MARK} ".join([*words, ""])
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        marks = np.flatnonzero(ids == ids[-1])
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, (4 * marks).tolist(), strict=True):
            self._known[word] = data[begin:end]
            begin = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set().union(*split)
        tails = {word: word.rstrip(".,") for word in new}
        # Lower-casing may add a mark that is no letter, as it does to a dotted capital I.
        stems = {s for s in tails.values() if s.isalpha() and s.lower().isalpha() and is_normalized("NFC", s)}
        self._learn(self._letters, [stem for stem in stems if stem not in self._known])
        marked = [word for word in new if self._MARK in word]
        self._known.update((w, np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes()) for w in marked)
        ends = {word[len(stem) :] for word, stem in tails.items() if stem in stems}
        whole = {word for word, stem in tails.items() if stem not in stems} | ends
        self._learn(self.tokenizer, list(whole.difference(self._known)))
        self._known.update((w, self._known[s] + self._known[w[len(s) :]]) for w, s in tails.items() if s in stems and w != s)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _blocks(definition: str, bits: int, end_id: int):
    closing = np.array([end_id], dtype="<u4").tobytes()

    def documents(batches) -> Iterator[tuple[int, int, bytes]]:
        encoder = _encoder(definition)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part, ids, texts = (batch[c].slice(at, TOGETHER).to_pylist() for c in ("part", "doc_id", "text"))
                yield from zip(part, ids, encoder.encode([t or "" for t in texts]), strict=True)

    def run(batches):
        held, doc_ids, ends, block, now = [], [], [], 0, None
        for part, doc_id, ids in documents(batches):
            if doc_ids and (part != now or ends[-1] >= BLOCK_TOKENS):
                yield _block(now, block, bits, held, doc_ids, ends)
                held, doc_ids, ends, block = [], [], [], block + 1
            now = part
            held += [ids, closing]
            doc_ids.append(doc_id)
            ends.append((ends[-1] if ends else 0) + len(ids) // 4 + 1)
        if doc_ids:
            yield _block(now, block, bits, held, doc_ids, ends)

    return run


def _block(part, block, bits, held, doc_ids, ends) -> pa.RecordBatch:
    packed = pack(np.frombuffer(b"".join(held), dtype="<u4"), bits)
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
    values = (part, block, bits, ends[-1], doc_ids, ends, packed)
    names = [column.split()[0] for column in BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode ``text`` of every document, append ``end_id``, and store the ids under ``path``.

    The tokenizer is read here and travels with the tasks, so executors need no copy of it.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    bits = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()
    docs, partitions = in_id_ranges(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    docs = docs.repartitionById(partitions, "part").sortWithinPartitions("part", F.col("doc_id").asc_nulls_last())
    docs.mapInArrow(_blocks(definition, bits, end_id), BLOCKS).write.option("compression", "zstd").parquet(path)


def read_blocks(spark, path: str) -> DataFrame:
    """The stored blocks with ``start``, the number of ids in all blocks before them."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # Blocks are summed within their part, and the parts, one row each, among themselves.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("block_start"))
    places = places.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    return blocks.join(places, ["part", "block"])


def _digests(batches):
    names = ("start", "bits", "doc_ids", "ends", "packed")
    for batch in batches:
        rows = []
        for start, bits, doc_ids, ends, packed in zip(*(batch[c].to_pylist() for c in names), strict=True):
            for doc_id, begin, end in zip(doc_ids, [0, *ends], ends, strict=False):
                ids = unpack(packed, bits, begin, end - begin)
                rows.append((doc_id, start + begin, end - begin, zlib.crc32(ids.astype("<u4").tobytes())))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_digests(spark, path: str) -> DataFrame:
    """Place, length and checksum of every stored document, read back from its ids."""
    return read_blocks(spark, path).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, without unpacking its neighbours; None when it isn't stored."""
    row = spark.read.schema(BLOCKS).parquet(path).where(F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        return None
    at = row["doc_ids"].index(doc_id)
    begin = row["ends"][at - 1] if at else 0
    return unpack(row["packed"], row["bits"], begin, row["ends"][at] - begin)
