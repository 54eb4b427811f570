"""Modelyard: Spark data pipelines for machine learning.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` training
and inference, ``sources`` readers and writers, ``plans`` batch jobs and named queries, and ``streaming``
the jobs that incrementally update stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
