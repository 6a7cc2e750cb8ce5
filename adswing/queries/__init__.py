"""Predefined queries. Each takes a SparkSession and an input directory and returns one DataFrame.

An optional third argument, :class:`adswing.queries.settings.Settings`, overrides the default dates and
thresholds. The ``sql`` directory contains plain SQL equivalents of most queries; see ``definitions``.
"""
