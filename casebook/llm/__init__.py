"""Operations for preparing training text and vectors at corpus scale."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
