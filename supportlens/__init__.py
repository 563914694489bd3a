"""supportlens: customer-support analytics on Spark.

Whole-table jobs for a mobile operator's support desk: ingesting catalogs,
tickets, articles and invoices; answering history, policy and return
eligibility questions for every customer at once; enriching text with
pluggable model backends; retrieving cited answers; and scoring and
monitoring assistant traces in batch or as streams.

Operators live in ``supportlens.operators`` and take and return DataFrames.
``supportlens.jobs`` binds them to a folder of Parquet tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run on executors (pandas UDFs,
# mapInPandas steps) are pickled by value, so executors need no installed
# copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
