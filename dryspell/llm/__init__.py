"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames and reads only its documented columns, so extra columns
are safe regardless of name. Empty input produces empty output. Nothing else in the library depends
on this package.

- ``style_tree``: main content extraction from web pages.
- ``languages``, ``toxicity``, ``licences``: document classification.
- ``exact_duplicates``, ``near_duplicates``, ``line_templates``: document and line deduplication.
- ``decontamination``: benchmark contamination detection.
- ``mixing``: resampling sources to target weights.
- ``token_shards``: bit-packed token ID storage.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
