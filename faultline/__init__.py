"""faultline: fleet fault-code analytics for predictive maintenance, as Spark DataFrame jobs.

Raw fault feeds, warranty claims, vehicle build options and a job-progress ledger go in; cleaned and
paired alerts, look-back window features per vehicle and calendar day, replacement labels, option
encodings, reductions, clusters and per-cluster models come out. Every job is a declarative
DataFrame plan over all vehicles and days at once.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package used inside Python tasks (pandas UDFs, mapInPandas) travel with the
# task by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
