"""quire: topic modelling and related-article recommendation on Spark.

Raw HTML articles become clean segmented text, tokens, vocabularies and
count vectors; latent Dirichlet allocation models are trained, saved, and
used to score documents; each article's nearest neighbours by topic mixture
are found exactly or through a shifted Z-order search.  Every step is a
function from DataFrames to a DataFrame, so steps compose into one Catalyst
plan.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]


def _ship_helpers_with_tasks() -> None:
    """Pickle this package's UDF helpers by value, so executors need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_helpers_with_tasks()
