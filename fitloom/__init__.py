"""PySpark jobs for predictive analytics on tabular data.

``plans`` and ``streaming`` contain the runnable jobs. They are composed from the DataFrame operators in
``operators``, the column expressions in ``functions`` and the readers and writers in ``sources``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
