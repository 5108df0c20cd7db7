"""PageRank over the directed listing graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.parts import Part, PartedGraph
from kithgraph.operators.edges import LISTING
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import stage

# Number of iterations chained into one query before the weights are materialized.
_ITERATIONS_PER_BATCH = 5


def compute_pagerank(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each linked user's PageRank ``score`` after exactly ``iterations`` steps. The scores sum to 1.

    Dangling nodes (users who list nobody) distribute their score evenly across all users. The edges are
    shuffled once into a `PartedGraph`, so each iteration shuffles only the rank contributions.
    """
    users = network.degrees.select("user_id", "lists_count")
    user_count, edge_count = users.agg(
        F.greatest(F.count("*"), F.lit(1)), F.zeroifnull(F.sum("lists_count"))
    ).first()
    graph = PartedGraph.build(
        users, network.links.select(LISTING), edge_count, network.hubs
    )

    # Weights are scores scaled by the number of users, so they start at 1.
    def compute_weights(part: Part) -> np.ndarray:
        if part.by_sender("unspent"):
            return (
                1
                - damping
                + damping * (part.heard_total() + part["unspent"].sum() / user_count)
            )
        return part["weight"] if part.by_sender("weight") else np.ones(part.size)

    def send_contributions(part: Part) -> None:
        weights = compute_weights(part)
        out_degrees = part["lists_count"]
        part.tell_amounts(weights / np.maximum(out_degrees, 1))
        dangling_mass = weights[out_degrees == 0].sum(keepdims=True)
        for key in part.keys:
            part.post(key, unspent=dangling_mass)

    def store_weights(part: Part) -> None:
        part.keep(weight=compute_weights(part))

    def get_scores(part: Part) -> dict[str, np.ndarray]:
        return {"user_id": part["user_id"], "score": part["weight"] / user_count}

    state = stage(graph.step(store_weights))
    for batch_start in range(0, iterations, _ITERATIONS_PER_BATCH):
        messages = state.rows
        for _ in range(min(_ITERATIONS_PER_BATCH, iterations - batch_start)):
            messages = graph.step(send_contributions, messages)
        state = state.replaced_by(graph.step(store_weights, messages))
    return graph.rows(get_scores, state.rows, "user_id long, score double")
