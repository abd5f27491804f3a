"""Scaling, distributed training, scoring and storage of regression models."""

from pyspark import cloudpickle

from casecast.ml import network

# These two modules run inside tasks. Sending them along means that executors need NumPy and
# Arrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(network)
