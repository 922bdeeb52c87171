"""Text preparation for language model training: filtering, deduplication, decontamination, packing and export.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Every row is a document, even if its `doc_id` is null or duplicated. Null text is treated as empty.
- Unused columns are passed through or ignored. An input column with the same name as an output is overwritten.
- Intermediate results are materialized as tables in `spark.checkpoint.dir`, so completed steps survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize functions by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
