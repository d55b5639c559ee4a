"""Training-data preparation: filters, deduplication, mixing, packing, search and formatting.

Every module works on plain DataFrames of documents, pages, vectors or chat turns.
`cartlane.llm.queries` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Worker processes may not have this package on their path, so the functions that run
# inside tasks travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
