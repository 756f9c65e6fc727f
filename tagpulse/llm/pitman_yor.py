"""A hierarchical Pitman-Yor model of byte sequences, seated by Gibbs sampling.

Every context (the bytes before a position) has a Chinese restaurant.  Its customers are the
bytes seen there, each table serves one byte, and each table sends one customer to the
restaurant of the context without its first byte.  Contexts that end alike so share
parents, up to a root that knows no context.  A byte's probability mixes what its
context has seen with what the parent predicts.

A sweep seats all customers of every dish anew, given what all other tables were before it: it draws the number
of tables that share them, restaurants of long contexts first; tables that open or close then change the
parents' customers.  Who sits where at these tables changes no probability, so only their number is kept.
Predictions are averaged over the sweeps after the first few.

An n-gram is one number: its bytes, the last one lowest.  The restaurants of one length are
arrays, so a sweep draws the tables of many dishes at once.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BURN_IN, SAMPLES = 3, 4

STRENGTH = 0.5

# Up to so many customers of a dish, every number of tables is weighed; beyond, its distribution is close to normal.
WEIGHED = 100

# Weights held at once.
BLOCK = 100_000


def discount_of(once: int, twice: int) -> float:
    """What each table gives up for new ones, from the numbers of dishes with one and two customers."""
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))


@cache
def _log_seatings(discount: float) -> np.ndarray:
    """By customers and tables: the log of the summed weights of all ways to seat them (generalised Stirling numbers)."""
    out = np.full((WEIGHED + 1, WEIGHED + 1), -np.inf)
    out[0, 0] = 0
    for n in range(WEIGHED):
        tables = np.arange(1, n + 1)
        out[n + 1, 1:] = out[n, :-1]
        out[n + 1, 1:n + 1] = np.logaddexp(out[n + 1, 1:n + 1], out[n, 1:n + 1] + np.log(n - discount * tables))
    return out


def _many_customers(customers: np.ndarray, opening: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of the number of tables, by the saddle point of the seatings' generating function."""
    ratio = np.log(customers) - np.log(opening)
    x = np.exp(np.minimum(ratio, 0) - 1)
    for _ in range(20):  # Newton's method; starts below the root of a concave function, so never passes it
        opened = -np.expm1(-x)
        x -= (np.log(opened) + (1 - discount) * x - ratio) / (np.exp(-x) / opened + 1 - discount)
    q = np.exp(-x)
    mean = -opening / discount * np.expm1(-discount * x)
    spread = mean - opening * q ** discount * (1 - q) / (q + (1 - discount) * (1 - q))
    return mean + (1 - q), np.maximum(spread, 0)


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, uniform: np.ndarray) -> np.ndarray:
    """The number of tables that share each dish's customers, drawn given the weight of opening one.

    ``uniform`` has a row per draw, with a random number from 0 to 1 for each dish.  The draws are summed.
    """
    tables = len(uniform) * np.minimum(customers, 1)
    opening = np.maximum(opening, np.finfo(np.float64).tiny)  # of a very long word it may round to 0
    few = np.flatnonzero((customers > 1) & (customers <= WEIGHED))
    few = few[np.argsort(customers[few], kind="stable")]
    sizes, starts = np.unique(customers[few], return_index=True)
    for size, alike in zip(sizes.tolist(), np.split(few, starts[1:])):
        at_once = BLOCK // size
        for dishes in (alike[n:n + at_once] for n in range(0, len(alike), at_once)):
            # A row per number of tables.
            weight = np.arange(1, size + 1)[:, None] * np.log(opening[dishes]) + _log_seatings(discount)[size, 1:size + 1, None]
            weight -= weight.max(0)
            np.exp(weight, out=weight)
            np.cumsum(weight, 0, out=weight)
            for draw in uniform:
                tables[dishes] += (weight[:-1] <= draw[dishes] * weight[-1]).sum(0)
    many = np.flatnonzero(customers > WEIGHED)
    mean, variance = _many_customers(customers[many], opening[many], discount)
    uniform = uniform[:, many]
    normal = np.sqrt(-2 * np.log1p(-uniform)) * np.cos(2 * np.pi * (uniform * 2 ** 20 % 1))
    tables[many] = np.clip(np.rint(mean + np.sqrt(variance) * normal), 1, customers[many]).sum(0)
    return tables


class Restaurants:
    """The restaurants for contexts of one length.  A dish is a context with the byte after it."""

    def __init__(self, dishes: np.ndarray, customers: np.ndarray):
        self.dishes = dishes
        self.context = np.unique(dishes >> np.uint64(8), return_inverse=True)[1]
        self.customers = customers.astype(np.int64)
        self.tables = np.minimum(self.customers, 1)  # at first all customers of a dish share one
        self.discount = discount_of((customers == 1).sum(), (customers == 2).sum())

    def _opening(self) -> np.ndarray:
        """For each dish, its restaurant's weight of a new table."""
        return (STRENGTH + self.discount * np.bincount(self.context, self.tables))[self.context]

    def probabilities(self, parent: np.ndarray) -> np.ndarray:
        """Of every dish, given the parents' probabilities for it."""
        total = STRENGTH + np.bincount(self.context, self.customers)[self.context]
        return (self.customers - self.discount * self.tables + self._opening() * parent) / total

    def seat(self, parent: np.ndarray, rng: np.random.Generator) -> None:
        """All customers take their seats anew."""
        self.tables = draw_tables(self.customers, self._opening() * parent, self.discount,
                                  rng.random((1, len(self.dishes))))


class Hierarchy:
    """The restaurants of all lengths for a set of n-grams that share their last context byte."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, root: np.ndarray, seed: int):
        self.rng = np.random.default_rng(seed)
        self.levels = [Restaurants(grams, counts)]
        self.parents: list[np.ndarray] = []
        for length in range(order - 1, 1, -1):
            below = self.levels[-1]
            dishes, parent = np.unique(below.dishes & np.uint64((1 << 8 * length) - 1), return_inverse=True)
            self.parents.append(parent)
            self.levels.append(Restaurants(dishes, np.bincount(parent, below.tables, len(dishes))))
        self.root = root[(self.levels[-1].dishes & np.uint64(255)).astype(np.int64)]

    def _predictions(self) -> list[np.ndarray]:
        """For each level, what its parents predict; last, the probabilities of the n-grams themselves."""
        out = [self.root]
        for level, parent in zip(self.levels[::-1], [*self.parents[::-1], None]):
            found = level.probabilities(out[-1])
            out.append(found if parent is None else found[parent])
        return out

    def sweep(self) -> None:
        predicted = self._predictions()[::-1][1:]
        for n, level in enumerate(self.levels):
            level.seat(predicted[n], self.rng)
            if n < len(self.parents):
                above = self.levels[n + 1]
                above.customers = np.bincount(self.parents[n], level.tables, len(above.dishes)).astype(np.int64)

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Averages over the sweeps: the n-grams' probabilities, and the tables by byte that the root gets."""
        probabilities, tables = np.zeros(len(self.levels[0].dishes)), np.zeros(256)
        for n in range(BURN_IN + SAMPLES):
            self.sweep()
            if n >= BURN_IN:
                probabilities += self._predictions()[-1] / SAMPLES
                top = self.levels[-1]
                tables += np.bincount((top.dishes & np.uint64(255)).astype(np.int64), top.tables, 256) / SAMPLES
        return probabilities, tables


def root_probabilities(customers: np.ndarray) -> np.ndarray:
    """Each byte's probability in the root restaurant, whose parent finds all 256 equally likely."""
    root, rng = Restaurants(np.arange(256, dtype=np.uint64), np.ceil(customers)), np.random.default_rng(0)
    uniform, out = np.full(256, 1 / 256), np.zeros(256)
    for n in range(BURN_IN + SAMPLES):
        root.seat(uniform, rng)
        out += root.probabilities(uniform) / SAMPLES * (n >= BURN_IN)
    return out
