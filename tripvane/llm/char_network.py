"""A small convolutional network over the characters of a finding and its surroundings, for two classes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = 100
# Printable ASCII is told apart; control characters share one symbol, all else another.
_SYMBOL = np.array([1] * 32 + list(range(2, 97)) + [1], dtype=np.int64)
OTHER = 97
# What comes before a finding, the finding, and what follows; padding belongs to neither.
REGIONS = 3
PADDING = REGIONS * SYMBOLS
# Positions looked at together in a long finding, and the longest view that shares an array with others.
STEPS, SHORT = 1 << 14, 512
# Parts of one that averaged parameters are counted in: sums of whole numbers don't depend on their order.
PARTS = 2.0 ** 40


def encoded(*regions: str) -> np.ndarray:
    """A number per character that gives its symbol and its region."""
    out = []
    for number, text in enumerate(regions):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        out.append(number * SYMBOLS + np.where(codes < 128, _SYMBOL[np.minimum(codes, 127)], OTHER))
    return np.concatenate(out)


class CharNetwork(NamedTuple):
    """Filters over ``width`` successive symbols, the strongest response of each in every region, and a logistic output."""

    filters: np.ndarray  # (width, SYMBOLS, n_filters)
    bias: np.ndarray
    weights: np.ndarray  # (REGIONS * n_filters,)
    offset: np.ndarray

    def strongest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``x`` the strongest response per region and filter, 0 at least, and its place."""
        width = len(self.filters)
        steps, symbols = x.shape[1] - width + 1, x % SYMBOLS
        total = sum(self.filters[k][symbols[:, k:k + steps]] for k in range(width)) + self.bias
        own = x[:, width // 2:width // 2 + steps, None] // SYMBOLS
        by_region = [np.where(own == region, np.maximum(total, 0), 0) for region in range(REGIONS)]
        return (np.concatenate([r.max(axis=1) for r in by_region], axis=1),
                np.concatenate([r.argmax(axis=1) for r in by_region], axis=1))

    def responses(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The strongest responses to views of any length, and the ``width`` symbols that each is due to."""
        width = len(self.filters)
        pooled = np.zeros((len(views), len(self.weights)))
        seen = np.zeros((width, *pooled.shape), dtype=np.int64)
        short = [i for i, view in enumerate(views) if len(view) <= SHORT]
        for rows in [*([short] if short else []), *[[i] for i, view in enumerate(views) if len(view) > SHORT]]:
            x = padded([views[i] for i in rows], width)
            for at in range(0, x.shape[1] - width + 1, STEPS):
                part = x[:, at:at + STEPS + width - 1]
                found, spots = self.strongest(part)
                symbols = np.stack([np.take_along_axis(part, spots + k, axis=1) % SYMBOLS for k in range(width)])
                better = found > pooled[rows]
                seen[:, rows] = np.where(better, symbols, seen[:, rows])
                pooled[rows] = np.where(better, found, pooled[rows])
        return pooled, seen

    def probability(self, view: np.ndarray) -> float:
        """Probability of class 1 for one finding of any length; all of it is looked at."""
        width = len(self.filters)
        x = padded([view], width)
        pooled = np.max([self.strongest(x[:, at:at + STEPS + width - 1])[0] for at in range(0, x.shape[1] - width + 1, STEPS)], axis=0)
        return float(1 / (1 + np.exp(-(pooled @ self.weights + self.offset)))[0])


def padded(views: list[np.ndarray], width: int) -> np.ndarray:
    """The views as rows of one array, with room for a filter to stand on their first and last characters."""
    side = width // 2
    out = np.full((len(views), max(map(len, views)) + 2 * side), PADDING, dtype=np.int64)
    for row, view in zip(out, views):
        row[side:side + len(view)] = view
    return out


class Training(NamedTuple):
    """A network in training, with the two running means of the Adam rule and its number of steps."""

    network: CharNetwork
    slopes: CharNetwork
    squares: CharNetwork
    steps: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in (*self.network, *self.slopes, *self.squares, self.steps)])

    def filled(self, values: np.ndarray) -> Training:
        """The same shapes with other ``values``."""
        shapes = [p.shape for p in (*self.network, *self.slopes, *self.squares, self.steps)]
        cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
        parts = [part.reshape(shape).copy() for part, shape in zip(np.split(values, cuts), shapes)]
        return Training(CharNetwork(*parts[:4]), CharNetwork(*parts[4:8]), CharNetwork(*parts[8:12]), parts[12])


def untrained(n_filters: int, width: int, rng: np.random.Generator) -> Training:
    net = CharNetwork(rng.normal(0, 0.1, (width, SYMBOLS, n_filters)), np.zeros(n_filters),
                      rng.normal(0, 0.1, REGIONS * n_filters), np.zeros(1))
    return Training(net, CharNetwork(*map(np.zeros_like, net)), CharNetwork(*map(np.zeros_like, net)), np.zeros(1))


def learn(state: Training, views: list[np.ndarray], y: np.ndarray, weight: np.ndarray, rng: np.random.Generator,
          batch: int = 64, rate: float = 0.01) -> None:
    """Go once through the ``views`` in random order and improve ``state`` in place."""
    net = state.network
    own = np.tile(np.arange(len(net.bias)), REGIONS)
    for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
        pooled, seen = net.responses([views[i] for i in rows])
        error = weight[rows] * (1 / (1 + np.exp(-(pooled @ net.weights + net.offset))) - y[rows]) / len(rows)
        back = error[:, None] * net.weights * (pooled > 0)
        slopes = [np.zeros_like(p) for p in net]
        for k, symbols in enumerate(seen):
            np.add.at(slopes[0][k], (symbols, np.broadcast_to(own, symbols.shape)), back)
        np.add.at(slopes[1], own, back.sum(axis=0))
        slopes[2][:], slopes[3][:] = error @ pooled, error.sum()
        state.steps[:] += 1
        for p, g, m, v in zip(net, slopes, state.slopes, state.squares):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** state.steps[0])) / (np.sqrt(v / (1 - 0.999 ** state.steps[0])) + 1e-8)


def fit_network(findings: DataFrame, n_rows: int, n_filters: int = 16, width: int = 5, epochs: int = 8, seed: int = 7) -> CharNetwork:
    """Train on all ``n_rows`` rows of ``findings(view array<int>, y int, weight double)``, ``y`` being 0 or 1.

    Every partition trains on its own rows. After each epoch the networks are
    averaged by their numbers of rows, and all go on from there.
    """
    state = untrained(n_filters, width, np.random.default_rng(seed))
    for epoch in range(epochs):

        def train(batches: Iterator[pd.DataFrame], start: Training = state, epoch: int = epoch) -> Iterator[pd.DataFrame]:
            own, rng, n = start.filled(start.flat()), np.random.default_rng([seed, epoch]), 0
            for rows in batches:
                if len(rows):
                    learn(own, list(rows["view"]), rows["y"].to_numpy(), rows["weight"].to_numpy(), rng)
                    n += len(rows)
            if n:
                values = own.flat()
                yield pd.DataFrame({"place": np.arange(len(values)), "share": np.rint(values * (n / n_rows) * PARTS).astype(np.int64)})

        shares = findings.mapInPandas(train, "place long, share long").groupBy("place").agg(F.sum("share").alias("share")).toPandas()
        state = state.filled(shares.sort_values("place")["share"].to_numpy() / PARTS)
    return state.network
