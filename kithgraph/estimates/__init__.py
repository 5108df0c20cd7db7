"""Sketch- and sample-based estimates of metrics that are too expensive to compute exactly."""
