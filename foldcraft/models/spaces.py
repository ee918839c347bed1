"""Hyperparameter search spaces, which map each setting to a list of choices or a distribution."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Uniform:
    """A continuous uniform distribution between two bounds."""

    low: float
    high: float

    def draw(self, rng: random.Random) -> float:
        return rng.uniform(self.low, self.high)


@dataclass(frozen=True)
class LogUniform(Uniform):
    """A log-uniform distribution between two positive bounds."""

    def draw(self, rng: random.Random) -> float:
        return math.exp(rng.uniform(math.log(self.low), math.log(self.high)))


SearchSpace = Mapping[str, Sequence | Uniform]


def sample_candidates(space: SearchSpace, n_samples: int, seed: int) -> list[dict]:
    """Sample up to ``n_samples`` candidates. A space of only lists and ranges is sampled without replacement."""
    rng = random.Random(seed)
    if any(isinstance(choices, Uniform) for choices in space.values()):
        return [
            {
                name: spec.draw(rng) if isinstance(spec, Uniform) else rng.choice(spec)
                for name, spec in space.items()
            }
            for _ in range(n_samples)
        ]
    grid_size = math.prod(map(len, space.values()))
    candidates = []
    for grid_idx in sorted(rng.sample(range(grid_size), min(n_samples, grid_size))):
        candidate = {}
        for name, choices in space.items():
            grid_idx, choice_idx = divmod(grid_idx, len(choices))
            candidate[name] = choices[choice_idx]
        candidates.append(candidate)
    return candidates
