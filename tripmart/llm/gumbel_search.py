"""Sample lattice paths without replacement using A* search with Gumbel noise.

Adding Gumbel noise to each path's log probability and taking the top k is equivalent to sampling without replacement
(Kool, van Hoof and Welling, 2019). The maximum perturbed score in a set of paths is itself a Gumbel variable located
at the set's log probability, which the lattice provides exactly. The search therefore samples one score per set,
expands the best set to find its best path, and pushes the subsets that branch off that path onto a priority queue,
each with a score conditioned to be lower than the path's (Maddison, Tarlow and Minka, 2014).
"""

import math
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tripmart.llm.piece_lattice import Lattice, Walk

# Upper bound on the range of double-precision Gumbel noise. Sets that trail by more than this can be pruned.
_NOISE_RANGE = 60


class Sample(NamedTuple):
    """A sampled path with its log probability and log inclusion probability."""

    edges: np.ndarray
    log_probability: float
    log_inclusion: float


class _PathSet(NamedTuple):
    """The paths that start with `prefix` and whose next edge is not in `taken`, with their maximum perturbed score."""

    score: float
    prefix: np.ndarray
    taken: tuple[int, ...]


def sample_paths(
    lattice: Lattice, walks: Sequence[Walk], rng: np.random.Generator
) -> list[Sample]:
    """Sample one distinct path for each of a text's independent `walks`, or return all paths if there are fewer."""
    queue = [_PathSet(rng.gumbel(), np.empty(0, np.int64), ())]
    samples = []
    for walk in walks:
        if not queue:
            break
        best_set = queue.pop()
        path = _best_path(lattice, best_set, walk, rng)
        prefix_log_p = np.concatenate([[0.0], lattice.log_probability[path]]).cumsum()
        queue.extend(
            _split_path_set(
                lattice, best_set, path, prefix_log_p, rng, len(walks) - len(samples)
            )
        )
        queue.sort(key=attrgetter("score"))
        samples.append((path, prefix_log_p[-1]))
    threshold = queue[-1].score if queue else -math.inf
    return [
        Sample(path, log_p, _log_inclusion_probability(log_p - threshold))
        for path, log_p in samples
    ]


def _best_path(
    lattice: Lattice, path_set: _PathSet, walk: Walk, rng: np.random.Generator
) -> np.ndarray:
    """Sample the path that attains the set's maximum perturbed score, in proportion to path probability."""
    sampled_edges = []
    sibling = path_set.taken[0] if path_set.taken else -1
    while sibling >= 0:
        edges = _open_siblings(lattice, sibling, path_set.taken)
        sampled_edges.append(
            edges[
                np.argmax(lattice.log_probability[edges] + rng.gumbel(size=len(edges)))
            ]
        )
        sibling = lattice.next_edge[sampled_edges[-1]]
    prefix = np.concatenate([path_set.prefix, np.array(sampled_edges, np.int64)])
    num_complete_words = np.count_nonzero(lattice.next_edge[prefix] < 0)
    return np.concatenate(
        [prefix, walk.edges[walk.word_start[num_complete_words] : walk.word_start[-1]]]
    )


def _split_path_set(
    lattice: Lattice,
    parent: _PathSet,
    path: np.ndarray,
    prefix_log_p: np.ndarray,
    rng: np.random.Generator,
    top_k: int,
) -> Iterator[_PathSet]:
    """Partition the rest of `parent` by where it diverges from `path`. Only the `top_k` best subsets are needed."""
    start = len(parent.prefix)
    end = np.count_nonzero(prefix_log_p[:-1] > prefix_log_p[start] - _NOISE_RANGE)
    log_mass = prefix_log_p[start:end] + lattice.log_alternatives[path[start:end]]
    if parent.taken:
        remaining = _open_siblings(lattice, path[start], (*parent.taken, path[start]))
        log_mass[0] = prefix_log_p[start] + np.logaddexp.reduce(
            lattice.log_probability[remaining]
        )
    scores = log_mass - np.log(rng.standard_exponential(len(log_mass)))
    for _ in range(min(top_k, np.count_nonzero(log_mass > -np.inf))):
        step = np.argmax(scores)
        excluded = (*(parent.taken if step == 0 else ()), path[start + step])
        yield _PathSet(
            -np.logaddexp(-parent.score, -scores[step]), path[: start + step], excluded
        )
        scores[step] = -np.inf


def _open_siblings(lattice: Lattice, edge: int, excluded: tuple[int, ...]) -> list[int]:
    return [
        other
        for other in range(lattice.first_sibling[edge], lattice.end_sibling[edge])
        if other not in excluded
    ]


def _log_inclusion_probability(margin: float) -> float:
    """Return log P(`margin` + Gumbel noise > 0), where `margin` is a path's log probability minus the threshold."""
    if margin < -_NOISE_RANGE:
        return margin
    return math.log(-math.expm1(-math.exp(min(margin, _NOISE_RANGE))))
