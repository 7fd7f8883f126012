"""crease: ball-by-ball performance analytics on Spark.

The library turns landing folders of match documents into a typed delivery
fact, enriches it, rolls it up per innings, career, phase, season and
head-to-head pair, scores recent form against each player's own baseline,
routes the findings to alert / watchlist / audit tables, logs data-quality
checks at every layer and answers parameterised serving queries.

Everything is expressed with DataFrame operations so that Catalyst plans the
work; no Python runs on executors except inside Spark's own JSON parser.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
