"""News recommendation on Spark, from raw clickstream files to evaluated recommendations.

``functions`` contains column expressions, ``operators`` DataFrame transformations and models,
``sources`` readers and stores, ``plans`` end-to-end batch jobs, ``streaming`` their streaming
counterparts and ``queries`` predefined reports over a directory of site tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
