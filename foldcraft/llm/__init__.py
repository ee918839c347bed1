"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column. Nothing else in foldcraft
depends on this package.
"""

from pyspark import cloudpickle

import foldcraft

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(foldcraft)
