"""Text corpus preprocessing for language model training.

Each module implements one operator as a Spark job; ``kernels`` contains the array operations that run in their tasks.
The operators share these conventions:

- Null text is treated as empty, and text is never truncated.
- An empty input produces an empty result with the usual output schema.
- Operators that add columns overwrite input columns of the same name and preserve all others.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor reruns only its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
