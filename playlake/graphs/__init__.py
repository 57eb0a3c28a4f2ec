"""Artist graphs and iterative graph algorithms.

Each iteration checkpoints its state to shared scratch space. This truncates lineage and limits
recomputation after an executor failure to part of one iteration.
"""
