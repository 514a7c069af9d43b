"""keyedflow: keyed sensor and word-stream analytics as Spark DataFrame jobs.

Every operator is a plain function over DataFrames. Where the batch and the
streaming form differ, the function looks at ``df.isStreaming`` and returns
the same schema either way; the Catalyst optimizer plans the rest.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions and stateful processors defined in this package travel to the
# executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
