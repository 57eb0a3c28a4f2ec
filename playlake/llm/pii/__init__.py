"""Weakly supervised PII detection, using only built-in DataFrame functions.

`kinds` defines candidate patterns and labeling functions, `model` trains on their votes, and `spans` applies both.
"""
