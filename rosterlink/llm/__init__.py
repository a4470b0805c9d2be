"""Text preparation for language model training: filtering, deduplication, mixing and packing.

Every operator takes a DataFrame of documents with `doc_id` (long) and `text`; some also use
`source`. Each row is treated as a document, even if its id is null or duplicated. Extra columns
never affect results, and any that share a name with an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
