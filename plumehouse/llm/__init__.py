"""Training data preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Unless an operator documents otherwise:

* null text is treated as empty, a null id is an ordinary id, and texts are never truncated;
* rows with the same id and text get the same result, and rows that share only an id are distinct documents;
* extra columns are never read, regardless of name; operators that return documents pass them through unchanged;
* empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
