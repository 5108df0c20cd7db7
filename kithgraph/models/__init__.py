"""Models trained on the network. Features are Spark aggregates, and training runs in MLlib."""
