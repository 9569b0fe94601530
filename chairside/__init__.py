"""chairside: appointment-slot analytics and booking jobs on Apache Spark.

The package answers availability questions, validates and replays booking
requests against a slot table, and labels and mines stored chat transcripts,
all as DataFrame and Structured Streaming jobs.

Layout:
    sources    readers and writers for the slot file, request log and envelopes
    functions  column expressions shared by the operators (text, dates, ids)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs, one per published query, taking (spark, data_dir)
    streaming  Structured Streaming versions of the request and chat jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (grouped folds, per-partition
# numbering) are shipped with the task rather than imported there, so
# executors need only pyspark, pandas and pyarrow, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
