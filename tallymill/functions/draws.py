"""Deterministic random values derived from a seed, a column name and the row id.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import cos, floor, lit, log, rint, sqrt, xxhash64

from tallymill.functions.columns import literal_at
from tallymill.functions.hashing import hash_to_unit_interval
from tallymill.functions.numeric import bin_label


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates random columns aliased to ``name``. Columns with different names are independent."""

    seed: int
    row_id: str = "id"

    def _unit(self, name: str) -> Column:
        return hash_to_unit_interval(xxhash64(lit(f"{self.seed}:{name}"), self.row_id))

    def uniform(self, name: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return (self._unit(name) * (high - low) + low).alias(name)

    def amount(self, name: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high`` and round to two decimal places."""
        return (rint(self.uniform(name, low * 100, high * 100)) / 100).alias(name)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return (floor(self._unit(name) * (high - low + 1)) + low).alias(name)

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self._unit(f"{name}:radius")) * -2)
        return (
            radius * cos(self._unit(f"{name}:angle") * math.tau) * stddev + mean
        ).alias(name)

    def choice(self, name: str, labels: Sequence[str]) -> Column:
        """Sample uniformly from ``labels``."""
        return literal_at(labels, (self._unit(name) * len(labels)).cast("int")).alias(
            name
        )

    def weighted_choice(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        edges = [0, *accumulate(weights.values())]
        return bin_label(self._unit(name) * edges[-1], edges, list(weights)).alias(name)
