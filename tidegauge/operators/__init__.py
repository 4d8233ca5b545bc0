"""Reusable DataFrame transformations.

Daily tables have one row per series and day, so the date range bounds the size of a window
partition, however active the series is. Live quotes have no such bound, so ``blocks`` and
``ticks`` split long series across tasks to limit skew.
"""
