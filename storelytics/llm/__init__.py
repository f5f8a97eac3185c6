"""Text preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless
documented otherwise, null text is treated as empty, null and duplicate IDs get no special handling,
other columns pass through unchanged, and output columns overwrite input columns of the same name.
Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Ship the task code with each job, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
