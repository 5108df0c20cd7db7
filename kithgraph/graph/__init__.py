"""Iterative graph algorithms over the whole network.

Each iteration writes its state to the shared checkpoint directory and releases the previous checkpoint. This
truncates lineage, bounds scratch space, and limits recomputation after an executor loss to one iteration.
"""
