"""Spark-native preparation and search of medical question-answer retrieval datasets.

The library turns journal-article XML and keyed question-answer JSON uploads into typed
tables, embeds retrieval text, keeps vector collections as Spark tables built from an
add log, and selects ranked topical subsets by nearest-neighbour search.  Every job is a
DataFrame plan; Python runs on executors only inside Arrow-batched helpers.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Serialise the library's executor-side helpers by value.

    The Arrow-batched helpers (block scorer, keyed-JSON writer, embedding client) then run
    on executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
