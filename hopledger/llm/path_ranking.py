"""Find the lexicographically smallest minimum-cost path through a trellis, using prefix doubling.

A cost pass prunes all but the optimal arcs. Nodes are then ranked by the first 1, 2, 4, ... labels of their smallest
outgoing path, like suffixes in Manber and Myers, "Suffix arrays" (1993). The ranks select each node's arc, and pointer
jumping reconstructs the path. Label sequences are never materialized, and many chains are solved in one set of arrays.
"""

from dataclasses import dataclass, replace

import numpy as np

from hopledger.llm.words import expand_group_indices
from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

INFINITE_COST = 1 << 60


@dataclass(frozen=True)
class Trellis:
    """Concatenated chains of layers, where each layer has one node for each of the `states`.

    Transition `m` goes from state `origins[m]` to `destinations[m]`. It enters the next layer if `advances[m]` is set;
    otherwise it stays in the same layer and must have a positive cost. `costs` and `letters` (the arc labels) have one
    row per layer and one column per transition.
    """

    states: int
    layer_counts: np.ndarray
    origins: np.ndarray
    destinations: np.ndarray
    advances: np.ndarray
    costs: np.ndarray
    letters: np.ndarray

    @property
    def last_layers(self) -> np.ndarray:
        """The index of each chain's last layer."""
        return np.cumsum(self.layer_counts) - 1

    @property
    def first_layers(self) -> np.ndarray:
        """The index of each chain's first layer."""
        return self.last_layers + 1 - self.layer_counts

    def least_paths(
        self, start_states: np.ndarray, end_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the chain, step number, layer and transition of every step on each chain's best path, in order.

        A path begins at the chain's entry in `start_states` and ends in a state allowed by its row of `end_mask`.
        """
        layers, transitions, source, target = self._optimal_arcs(end_mask)[1:]
        num_nodes = len(self.costs) * self.states
        labels = self.letters[layers, transitions]
        ranks = rank_nodes(num_nodes, source, target, labels)

        arc_order = np.lexsort([ranks[target], labels, source])
        best_arcs = arc_order[np.diff(source[arc_order], prepend=-1) > 0]
        arc_by_node = np.full(num_nodes, -1)
        successor = np.arange(num_nodes)
        arc_by_node[source[best_arcs]], successor[source[best_arcs]] = (
            best_arcs,
            target[best_arcs],
        )
        chains, steps, nodes = trace_paths(
            successor, self.first_layers * self.states + start_states
        )
        return (
            chains,
            steps,
            layers[arc_by_node[nodes]],
            transitions[arc_by_node[nodes]],
        )

    def crossings(self) -> tuple[np.ndarray, np.ndarray]:
        """Reduce each chain to one step of a coarser trellis: its best path's cost and rank for every state pair."""
        num_states = self.states
        num_chains = len(self.layer_counts)
        costs, labels = (
            np.tile(matrix, (num_states, 1)) for matrix in (self.costs, self.letters)
        )
        tiled = replace(
            self,
            layer_counts=np.tile(self.layer_counts, num_states),
            costs=costs,
            letters=labels,
        )
        cost_to_go, layers, transitions, source, target = tiled._optimal_arcs(
            np.eye(num_states, dtype=bool).repeat(num_chains, 0)
        )
        ranks = rank_nodes(len(cost_to_go), source, target, labels[layers, transitions])

        def gather_by_state_pair(node_values: np.ndarray) -> np.ndarray:
            start_values = node_values.reshape(-1, num_states)[tiled.first_layers]
            return (
                start_values.reshape(num_states, num_chains, num_states)
                .transpose(1, 2, 0)
                .reshape(num_chains, -1)
            )

        return gather_by_state_pair(cost_to_go), gather_by_state_pair(ranks)

    def _optimal_arcs(self, end_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's minimum cost-to-go, and the layer, transition, source and target of each optimal arc."""
        layers_to_end = np.repeat(self.last_layers, self.layer_counts) - np.arange(
            len(self.costs)
        )
        backward_order = np.argsort(layers_to_end, kind="stable")
        positions, transitions = np.nonzero(self.costs[backward_order] < INFINITE_COST)
        layers = backward_order[positions]
        source = layers * self.states + self.origins[transitions]
        target = (
            layers + self.advances[transitions]
        ) * self.states + self.destinations[transitions]
        costs = self.costs[layers, transitions]

        cost_to_go = np.full(len(self.costs) * self.states, INFINITE_COST)
        cost_to_go.reshape(-1, self.states)[self.last_layers] = np.where(
            end_mask, 0, INFINITE_COST
        )
        bounds = np.searchsorted(
            layers_to_end[layers], np.arange(layers_to_end.max() + 2)
        )
        for level in map(slice, bounds, bounds[1:]):
            while (
                (candidate_costs := costs[level] + cost_to_go[target[level]])
                < cost_to_go[source[level]]
            ).any():
                np.minimum.at(cost_to_go, source[level], candidate_costs)
        is_optimal = (costs + cost_to_go[target] == cost_to_go[source]) & (
            cost_to_go[source] < INFINITE_COST
        )
        return (
            cost_to_go,
            layers[is_optimal],
            transitions[is_optimal],
            source[is_optimal],
            target[is_optimal],
        )


def rank_nodes(
    num_nodes: int, source: np.ndarray, target: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Rank the nodes of a DAG by their lexicographically smallest label sequence to a sink. Equal sequences tie.

    When ranks cover `k` labels, each node points to every node reachable by its smallest `k`-label prefix. Its rank for
    `2k` labels is its own rank followed by the minimum rank among those nodes, and the pointers are doubled through the
    nodes that attain that minimum.
    """
    is_sink = np.bincount(source, minlength=num_nodes) == 0
    ranks = np.where(is_sink, 0, INFINITE_COST)
    np.minimum.at(ranks, source, labels + 1)
    min_arcs = labels + 1 == ranks[source]
    pointers = np.append(
        source[min_arcs] * num_nodes + target[min_arcs],
        np.flatnonzero(is_sink) * (num_nodes + 1),
    )
    while True:
        pointers.sort()
        tails, heads = np.divmod(pointers[np.diff(pointers, prepend=-1) > 0], num_nodes)
        if is_sink[heads].all():
            return ranks
        out_degrees = np.bincount(tails)
        group_starts = np.cumsum(out_degrees) - out_degrees
        next_ranks = np.minimum.reduceat(ranks[heads], group_starts)
        min_arcs = np.flatnonzero(ranks[heads] == next_ranks[tails])
        groups, offsets = expand_group_indices(out_degrees[heads[min_arcs]])
        pointers = (
            tails[min_arcs[groups]] * num_nodes
            + heads[group_starts[heads[min_arcs[groups]]] + offsets]
        )
        ranks = np.unique(ranks * (ranks.max() + 1) + next_ranks, return_inverse=True)[
            1
        ]


def trace_paths(
    successor: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the path index, step number and node of each step, in order, stopping before a node with a self-loop."""
    paths = np.flatnonzero(successor[starts] != starts)
    steps = np.zeros_like(paths)
    nodes = starts[paths]
    jump = successor
    stride = 1
    while len(extendable := np.flatnonzero(successor[jump[nodes]] != jump[nodes])):
        paths = np.append(paths, paths[extendable])
        steps = np.append(steps, steps[extendable] + stride)
        nodes = np.append(nodes, jump[nodes[extendable]])
        jump = jump[jump]
        stride = 2 * stride
    order = np.lexsort([steps, paths])
    return paths[order], steps[order], nodes[order]
