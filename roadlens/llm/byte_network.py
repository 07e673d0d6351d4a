"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over the whole document.  Within every chunk each filter keeps its
strongest response, a small layer turns these into the chunk's quality, and the chunks of a
document are averaged and calibrated into one probability.  Chunks overlap by half.

Defined results: a null or empty text is one chunk of padding; equal texts score alike; when
the labels hold one class only, every score is that class's share, smoothed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm import wordscan

#: Bytes a filter sees, in steps of two; filters; units of the layer above.
STEPS, FILTERS, HIDDEN = 4, 32, 16
#: Bytes of a chunk; the next chunk starts halfway.
CHUNK = 256
PIECE_BYTES = 500_000


def _byte_features() -> np.ndarray:
    """What a filter knows of each byte: its kind, and a fixed code that tells letters apart."""
    byte = np.arange(256)
    kinds = [
        (byte >= 65) & (byte <= 90),
        (byte >= 97) & (byte <= 122),
        (byte >= 48) & (byte <= 57),
        np.isin(byte, wordscan.SPACES),
        np.isin(byte, [33, 44, 46, 63]),  # ! , . ?
        byte >= 128,
    ]
    code = np.random.default_rng(5).choice([-0.5, 0.5], size=(256, 6))
    table = np.concatenate([np.stack(kinds, axis=1), code], axis=1).astype(np.float32)
    table[0] = 0  # padding
    return table


BYTES = _byte_features()


@dataclass
class ByteNetwork:
    filters: np.ndarray  # STEPS x two bytes' features x FILTERS
    layer: np.ndarray
    layer_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Of every filter at every second byte; the last places see padding."""
        pairs = BYTES[data].reshape(*data.shape[:-1], -1, 2 * BYTES.shape[1])
        n = pairs.shape[-2] - STEPS + 1
        return sum(pairs[..., k : k + n, :] @ self.filters[k] for k in range(STEPS))

    def chunk_logits(self, strongest: np.ndarray) -> np.ndarray:
        return np.tanh(strongest @ self.layer + self.layer_bias) @ self.out + self.out_bias

    def raw_scores(self, texts: list[bytes]) -> np.ndarray:
        """Mean quality of each text's chunks, before calibration."""
        scores, first = np.zeros(len(texts)), 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size < PIECE_BYTES):
                size += len(texts[last])
                last += 1
            scores[first:last] = self._scored(texts[first:last])
            first = last
        return scores

    def _scored(self, texts: list[bytes]) -> np.ndarray:
        room = [max(CHUNK, -(-len(t) // 2) * 2) for t in texts]
        pad = 2 * STEPS
        at = np.cumsum([0, *(r + pad for r in room)])
        data = np.frombuffer(b"".join(t.ljust(r + pad, b"\0") for t, r in zip(texts, room, strict=True)), dtype=np.uint8)
        chunks = [1 + max(0, -(-(r - CHUNK) // (CHUNK // 2))) for r in room]
        text = np.repeat(np.arange(len(texts)), chunks)
        order = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        end = at[text] + np.array(room)[text]
        begin = np.minimum(at[text] + order * (CHUNK // 2), end - CHUNK) // 2
        # reduceat takes the maximum from each bound to the next; every second one is a chunk.
        bounds = np.stack([begin, begin + CHUNK // 2], axis=1).ravel()
        strongest = np.maximum.reduceat(self.responses(data), bounds, axis=0)[::2]
        quality = _sigmoid(self.chunk_logits(strongest))
        return np.bincount(text, quality, len(texts)) / np.array(chunks)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        slope, shift = self.calibration
        return _sigmoid(slope * self.raw_scores(texts) + shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _training_chunks(texts: list[bytes], labels: np.ndarray, per_text: int, rng) -> tuple[np.ndarray, np.ndarray]:
    rows, targets = [], []
    for text, label in zip(texts, labels, strict=True):
        for _ in range(min(per_text, 1 + len(text) // CHUNK)):
            begin = int(rng.integers(0, max(1, len(text) - CHUNK + 1)))
            rows.append(text[begin : begin + CHUNK].ljust(CHUNK + 2 * STEPS, b"\0"))
            targets.append(label)
    return np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), -1), np.array(targets, dtype=np.float32)


def fit(texts: list[str], labels: list[int], passes: int = 6, per_text: int = 4, seed: int = 3) -> ByteNetwork:
    """Fit on whole labelled texts: filters on random chunks, the calibration on all chunks."""
    rng = np.random.default_rng(seed)
    width = 2 * BYTES.shape[1]
    weights = [
        rng.normal(0, 0.2, (STEPS, width, FILTERS)),
        rng.normal(0, 0.2, (FILTERS, HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, 0.2, HIDDEN),
        np.zeros(1),
    ]
    network = ByteNetwork(*(w.astype(np.float32) for w in weights))
    share = (sum(labels) + 1) / (len(labels) + 2)
    if len(set(labels)) < 2:
        network.calibration = (0.0, float(np.log(share / (1 - share))))
        return network
    encoded, target = [t.encode("utf-8", "replace") for t in texts], np.array(labels, dtype=np.float32)
    chunks, wanted = _training_chunks(encoded, target, per_text, rng)
    balance = np.where(wanted == 1, 0.5 / wanted.mean(), 0.5 / (1 - wanted.mean())).astype(np.float32)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in _weights(network)]
    step, size = 0, 128
    for _ in range(max(passes, -(-600 * size // len(chunks)))):
        order = rng.permutation(len(chunks))
        for at in range(0, len(order), size):
            now = order[at : at + size]
            step += 1
            for w, g, (m, v) in zip(_weights(network), _gradients(network, chunks[now], wanted[now], balance[now]), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network.calibration = _calibrated(network.raw_scores(encoded), target)
    return network


def _weights(n: ByteNetwork) -> list[np.ndarray]:
    return [n.filters, n.layer, n.layer_bias, n.out, n.out_bias]


def _gradients(n: ByteNetwork, data: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    responses = n.responses(data)
    best = responses.argmax(axis=1)
    strongest = np.take_along_axis(responses, best[:, None], axis=1)[:, 0]
    hidden = np.tanh(strongest @ n.layer + n.layer_bias)
    error = (_sigmoid(hidden @ n.out + n.out_bias) - wanted) * weight / len(wanted)
    to_hidden = error[:, None] * n.out * (1 - hidden**2)
    to_filters = to_hidden @ n.layer.T
    # Only the place of the strongest response moves a filter.
    pairs = BYTES[data].reshape(len(data), -1, 2 * BYTES.shape[1])
    rows = np.arange(len(data))[:, None]
    filters = [np.einsum("bf,bfd->df", to_filters, pairs[rows, best + k]) for k in range(STEPS)]
    return [np.stack(filters), strongest.T @ to_hidden, to_hidden.sum(0), hidden.T @ error, error.sum(keepdims=True)]


def _calibrated(raw: np.ndarray, wanted: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from raw scores to probabilities, by Newton steps."""
    inputs, beta = np.stack([raw, np.ones_like(raw)], axis=1), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(inputs @ beta)
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag([1e-2, 1e-4])
        beta += np.linalg.solve(hessian, inputs.T @ (wanted - p) - np.array([1e-2, 1e-4]) * beta)
    return float(beta[0]), float(beta[1])


def with_score(docs: DataFrame, network: ByteNetwork, keep_text: bool = True) -> DataFrame:
    """Add ``score``, the probability that a text is of good quality; one of that name is replaced."""
    docs = docs.drop("score")
    kept = [c for c in docs.columns if keep_text or c != "text"]

    def run(batches):
        for batch in batches:
            data, at = wordscan.text_buffers(batch["text"])
            scores = network.scores([data[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    return docs.mapInArrow(run, docs.select(*[f"`{c}`" for c in kept]).schema.add("score", "double"))
