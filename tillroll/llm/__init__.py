"""Text preprocessing for language model training: filtering, deduplication, decontamination, mixing and sharding.

Document DataFrames have at least `doc_id` and `text` columns. Throughout the package, null text is treated as empty,
and columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
