"""flowrank: passenger-flow reports and ranked-outcome models on Spark DataFrames.

Two families of jobs share this package:

* transit ridership: raw gate taps are validated, de-duplicated and paired
  into trips, which feed daily, time-bucket, origin-destination, station and
  zone reports;
* ranked outcomes: race results are turned into feature rows and fitted with
  a discounted rank-ordered logit (and a probit win model), each fit step
  being one distributed aggregation.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's task code by value, so Python workers need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
