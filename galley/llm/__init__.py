"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Every operator processes texts in full, regardless of length, and returns an empty result for empty input. Operators
read only the specified columns. Those that return input rows preserve all other columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
