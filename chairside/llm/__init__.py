"""Prepare a text corpus for language model training: filter, deduplicate, pseudonymise, mix and tokenise.

Nothing else in the library depends on this subpackage. Its operators take a table of documents with an integer
`doc_id` and a `text` column. Ids may be null or duplicated, and null text is treated as empty. Operators that add
columns overwrite existing columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors can run this subpackage's functions without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
