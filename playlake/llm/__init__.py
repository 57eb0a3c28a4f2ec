"""Text corpus preparation for language model training: archives, cleaning, deduplication and packing.

The operators take a DataFrame with an integer `doc_id` and a `text` column. Other columns never affect
the result, regardless of their names: reports omit them, and filters pass them through.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
