"""Training corpus preparation: formatting, scanning, filtering, deduplication and encoding.

All document operators follow these conventions; see each operator's docstring for specifics.

- They read only the columns named by `id_col` and `text_col`, so other input columns cannot
  collide with internal ones. The output id column is named `doc_id`.
- Null text is treated as an empty string. Texts of any length are processed without truncation.
- Empty input produces an empty result with the usual schema.
- The `drop_*` functions filter rows and leave all columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the small amount of task code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
