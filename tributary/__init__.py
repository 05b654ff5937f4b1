"""tributary: file ingestion and record dataflows on Spark.

The library reads folders of CSV files by their own headers, decodes them
strictly into typed person records, reshapes and merges record streams,
keeps ingesting as new files land, computes exact running products past
Spark's 38-digit decimal limit, and writes ordered text or hands records to
callbacks.  Everything is a plain function over DataFrames (batch or
Structured Streaming); only the exact big-integer arithmetic runs in Python
workers, through Arrow-batched ``mapInPandas`` / ``applyInPandas``.

Layout:

* ``sources``   - table, directory and integer-range inputs
* ``functions`` - Column expressions (CSV cutting, strict integers, names)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - whole jobs that take ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming versions of the jobs
* ``sinks``     - ordered text output and idempotent callback delivery
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python-side workers (exact products, callbacks) are shipped by value so
# executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]
