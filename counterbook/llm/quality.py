"""Document quality by a small convolutional network over bytes.

Filters slide over the bytes of the whole text. The text is cut into chunks that
overlap by a filter's width, so no place is missed; each filter keeps its strongest
response per chunk, and the mean and the maximum over all chunks are combined into one
probability. Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from counterbook.llm.common import scored
from counterbook.llm.labelled import labelled_sample

STRIDE, BLOCKS, CHUNK = 4, 2, 128  # a filter spans STRIDE * BLOCKS bytes; CHUNK places make a chunk


@dataclass
class ByteNetwork:
    """``embed`` gives each byte's vector, ``filters`` is (blocks, stride * vector, filters)."""
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def features(self, text: bytes, places: bool = False) -> np.ndarray | tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean and maximum over the chunks of each filter's strongest response; with
        ``places`` also where each chunk has it, and the chunk that has the maximum."""
        n = max(1, -(-len(text) // STRIDE))
        padded = np.zeros((n + BLOCKS - 1) * STRIDE, np.uint8)
        padded[:len(text)] = np.frombuffer(text, np.uint8)
        blocks = self.embed[padded].reshape(n + BLOCKS - 1, -1)
        found = blocks[:n] @ self.filters[0]
        for k in range(1, BLOCKS):
            found += blocks[k:k + n] @ self.filters[k]
        starts = np.arange(0, n, CHUNK)
        pooled = np.maximum(np.maximum.reduceat(found, starts) + self.bias, 0)
        out = np.concatenate([pooled.mean(0), pooled.max(0)])
        if not places:
            return out
        at = np.stack([found[s:s + CHUNK].argmax(0) + s for s in starts])
        return out, np.where(pooled > 0, at, -1), pooled.argmax(0)

    def scores(self, many: Sequence[bytes]) -> np.ndarray:
        x = np.array([self.features(t) for t in many]).reshape(len(many), len(self.weights))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.offset, -30, 30)))


def train(many: Sequence[bytes], labels: np.ndarray, filters: int = 16, size: int = 8, epochs: int = 8,
          batch: int = 32, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit the network by stochastic gradients (Adam) on the log loss.

    Max pooling passes gradients to the strongest places alone, which keeps it quick.
    With one class or none, every score is the share of label 1, or one half."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.5, (256, size)).astype(np.float32),
                      rng.normal(0, 0.3, (BLOCKS, STRIDE * size, filters)).astype(np.float32),
                      np.zeros(filters, np.float32), np.zeros(2 * filters), 0.0)
    share = min(max(labels.mean(), 0.01), 0.99) if len(labels) else 0.5
    net.offset = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return net
    net.weights = rng.normal(0, 0.1, 2 * filters)
    values = [net.embed, net.filters, net.bias, net.weights]
    first, second, step = [np.zeros(v.shape) for v in values], [np.zeros(v.shape) for v in values], 0
    offset_rate = 0.05
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(many)), max(1, len(many) // batch)):
            grads = [np.zeros(v.shape) for v in values]
            error = 0.0
            for i in part:
                x, at, top = net.features(many[i], places=True)
                off = 1 / (1 + np.exp(-np.clip(x @ net.weights + net.offset, -30, 30))) - labels[i]
                error += off
                grads[3] += off * x
                back = np.tile(off * net.weights[:filters] / len(at), (len(at), 1))
                back[top, np.arange(filters)] += off * net.weights[filters:]
                chunk, f = np.nonzero((at >= 0) & (np.abs(back) > 1e-7))
                place, g = at[chunk, f], back[chunk, f]
                np.add.at(grads[2], f, g)
                text = np.frombuffer(many[i], np.uint8)
                where = place[:, None] * STRIDE + np.arange(STRIDE * BLOCKS)
                seen = np.where(where < len(text), text[np.minimum(where, len(text) - 1)] if len(text) else 0, 0)
                kernels = net.filters.reshape(-1, filters)
                windows = net.embed[seen].reshape(len(f), len(kernels))
                per_filter = np.zeros((filters, kernels.shape[0]))
                np.add.at(per_filter, f, windows * g[:, None])
                grads[1] += per_filter.T.reshape(net.filters.shape)
                np.add.at(grads[0], seen.ravel(), (kernels.T[f] * g[:, None]).reshape(-1, size))
            step += 1
            now = rate * (1 - epoch / epochs)
            net.offset -= offset_rate * error / len(part)
            for v, g, m, s in zip(values, grads, first, second):
                g = g / len(part) + 1e-4 * v
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= (now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(v.dtype)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 20_000) -> ByteNetwork:
    """Train on ``labels.quality``, at most ``max_rows`` texts of up to ``max_chars`` characters."""
    many, known = labelled_sample(docs, labels, "quality", max_rows, max_chars)
    return train([t.encode(errors="replace") for t in many], known)


def score_quality(docs: DataFrame, network: ByteNetwork, keep: Sequence[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """The columns ``keep`` and, as ``name``, the probability of good quality, of every row.

    Null texts are scored as empty ones."""
    return scored(docs, lambda many: network.scores([t.encode(errors="replace") for t in many]), list(keep), name)
