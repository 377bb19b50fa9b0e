"""Operators for preparing text corpora: cleaning, deduplication, screening and mixing."""

import sys

from pyspark import cloudpickle

# Python workers need not have this package installed: its functions are sent
# with the tasks that call them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
