"""Cluster-based outlier detection on Spark DataFrames.

The package is a set of DataFrame-to-DataFrame operators (cleaning point
files, min-max scaling, k-means, micro-cluster reassignment, stratified
sampling, distance scoring, per-cluster thresholds) and two detectors built
from them:

* the centroid detector flags points unusually far from their cluster centre;
* the neighbour detector compares each point with its nearest neighbours in a
  per-cluster sample, so that small clumps of outliers are caught as well.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions inside Spark's task closures.

    Arrow-batched UDFs defined here then run on executors that do not have
    the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
