"""Plan sequence packing from a histogram of piece lengths. The cost is independent of corpus size.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program (Gilmore and
Gomory, 1961) minimises the fractional number of sequences needed to cover every piece. It is solved by multiplicative
weights: each length has a dual price that rises while it is under-covered and falls while it is over-covered, each
configuration's weight is exponential in its price, and a knapsack step generates the highest-priced ones to add.

The solution is rounded to integer sequence counts, and the few remaining pieces are packed by best-fit decreasing.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np

# Groups of (length, piece count), in the order they appear in a sequence.
Configuration = tuple[tuple[int, int], ...]
# How far a configuration's price can fall below a sequence's cost before its weight decays. Annealed each pricing round.
FIRST_TEMPERATURE, LAST_TEMPERATURE = 0.02, 0.001
UPDATES_PER_PRICING = 40
# Each pricing round adds one configuration per length, so fewer lengths need more rounds, but each round is cheaper.
POOL_SIZE = 32_000
MIN_PRICINGS, MAX_PRICINGS = 16, 80


def n_tokens(configuration: Configuration) -> int:
    """Return the total number of tokens in a configuration."""
    return sum(length * n_pieces for length, n_pieces in configuration)


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that hold exactly `histogram[n]` pieces of each length n.

    The sequence capacity is the histogram's last index.
    """
    if not histogram.any():
        return Counter()
    return pack_best_fit_decreasing(
        *_round_solution(solve_relaxation(histogram), histogram)
    )


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning fractional sequence counts per configuration that cover `demand`."""
    capacity = len(demand) - 1
    active_lengths = np.flatnonzero(demand)
    prices = np.arange(capacity + 1) / capacity
    pool: dict[Configuration, int] = {}
    entries = np.empty((3, 0), np.int64)
    n_rounds = min(max(POOL_SIZE // len(active_lengths), MIN_PRICINGS), MAX_PRICINGS)
    for temperature in np.geomspace(FIRST_TEMPERATURE, LAST_TEMPERATURE, n_rounds):
        new_configs = [
            config
            for config in price_configurations(prices, demand)
            if config not in pool
        ]
        pool.update(zip(new_configs, count(len(pool))))
        new_entries = np.array(
            [(pool[config], *group) for config in new_configs for group in config],
            np.int64,
        ).reshape(-1, 3)
        config_idx, lengths, counts = entries = np.hstack([entries, new_entries.T])
        for _ in range(UPDATES_PER_PRICING):
            usage = np.exp(
                np.clip(
                    (np.bincount(config_idx, counts * prices[lengths]) - 1)
                    / temperature,
                    -300,
                    300,
                )
            )
            coverage = np.bincount(lengths, counts * usage[config_idx], capacity + 1)
            prices[active_lengths] *= (
                demand[active_lengths] / coverage[active_lengths]
            ) ** temperature
    return dict(zip(pool, usage))


def price_configurations(prices: np.ndarray, demand: np.ndarray) -> list[Configuration]:
    """For each length with nonzero demand, find the highest-priced configuration whose longest piece has that length."""
    capacity = len(demand) - 1
    best_prices = np.zeros(capacity + 1)
    items = [(0, 0)]
    backpointers = [np.zeros(capacity + 1, np.min_scalar_type(3 * capacity))]
    starts = []

    def add_knapsack_item(length: int, n_pieces: int) -> None:
        size = length * n_pieces
        prices_with_item = (
            best_prices[: capacity + 1 - size] + prices[length] * n_pieces
        )
        backpointers.append(backpointers[-1].copy())
        backpointers[-1][size:][prices_with_item >= best_prices[size:] - 1e-12] = len(
            items
        )
        np.maximum(best_prices[size:], prices_with_item, out=best_prices[size:])
        items.append((length, n_pieces))

    for length in np.flatnonzero(demand).tolist():
        for n_pieces in _binary_split(min(demand[length], capacity // length) - 1):
            add_knapsack_item(length, n_pieces)
        starts.append((length, len(items) - 1))
        add_knapsack_item(length, 1)

    configurations = []
    for max_length, item_idx in starts:
        configuration = [(max_length, 1)]
        free_space = capacity - max_length
        while item_idx := backpointers[item_idx][free_space]:
            configuration.append(items[item_idx])
            free_space = free_space - n_tokens(configuration[-1:])
            item_idx = item_idx - 1
        configurations.append(tuple(configuration))
    return configurations


def _binary_split(total: int) -> Iterator[int]:
    """Split `total` into powers of two and a remainder, so that every count up to `total` is a subset sum."""
    part = 1
    while total > 0:
        yield int(min(part, total))
        total, part = total - part, 2 * part


def _round_solution(
    usage: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Round sequence counts, largest first, without exceeding `demand`. Return the plan and the remaining demand."""
    plan, remaining = Counter(), demand.copy()
    for configuration, weight in sorted(usage.items(), key=lambda item: -item[1]):
        if weight < 0.5:
            break
        required = sum(
            (Counter({length: n_pieces}) for length, n_pieces in configuration),
            Counter(),
        )
        n_sequences = int(
            min(
                round(weight),
                *(
                    remaining[length] // n_pieces
                    for length, n_pieces in required.items()
                ),
            )
        )
        if n_sequences:
            for length, n_pieces in configuration:
                remaining[length] -= n_sequences * n_pieces
            plan[configuration] = n_sequences
    return plan, remaining


def pack_best_fit_decreasing(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Pack the `remaining` pieces, longest first, each into the sequence with the least free space that fits it."""
    capacity = len(remaining) - 1
    by_free_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    for configuration, n_sequences in [*plan.items(), ((), int(remaining.sum()))]:
        by_free_space[capacity - n_tokens(configuration)].append(
            (configuration, n_sequences)
        )
    for length in reversed(np.flatnonzero(remaining).tolist()):
        n_pieces = int(remaining[length])
        free_space = length
        while n_pieces:
            while not by_free_space[free_space]:
                free_space += 1
            configuration, n_sequences = by_free_space[free_space].pop()
            n_per_sequence = min(free_space // length, n_pieces)
            n_used = min(n_sequences, n_pieces // n_per_sequence)
            by_free_space[free_space - n_per_sequence * length].append(
                ((*configuration, (length, n_per_sequence)), n_used)
            )
            if n_used < n_sequences:
                by_free_space[free_space].append((configuration, n_sequences - n_used))
            n_pieces -= n_per_sequence * n_used
    final_plan: Counter[Configuration] = Counter()
    for configuration, n_sequences in (
        entry for entries in by_free_space[:capacity] for entry in entries
    ):
        final_plan[configuration] += n_sequences
    return final_plan
