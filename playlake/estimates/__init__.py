"""Approximate aggregations using bounded-size sketches, for queries that are too expensive to compute exactly."""
