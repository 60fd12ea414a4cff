"""tallyline: Spark jobs for lateness files, lateness records and word counts.

The library reads line-oriented text (tab-separated lateness files, plain
notes) and typed lateness records, and computes per-student means with a
mean-of-means footer, truncated totals, sorted key/value text output and word
counts.  Every operator is a function from DataFrames to a DataFrame built
from Spark's own expressions, so the same code runs on Parquet tables, on
text folders and, for the incremental jobs, on streams.

Modules:

- ``functions``: column expressions (tab fields, the measure grammar, tokens,
  float32 text).
- ``operators``: DataFrame operators (parsing, tokenizing, aggregates, the
  total row, global ordering, order-dependent float32 folds).
- ``sources``: reading text folders and writing key/value text.
- ``plans``: end-to-end jobs over folders of tables or text.
- ``streaming``: incremental versions of the report and the word count.
"""

from tallyline.operators.aggregates import (
    avg_by_key,
    count_distinct_keys,
    mean_of_means,
    sum_by_key,
    truncated_total,
)
from tallyline.operators.ordering import sort_by_text_key
from tallyline.operators.parse import parse_tsv_measures
from tallyline.operators.tokenize import tokenize_words, word_count

__all__ = [
    "avg_by_key",
    "count_distinct_keys",
    "mean_of_means",
    "parse_tsv_measures",
    "sort_by_text_key",
    "sum_by_key",
    "tokenize_words",
    "truncated_total",
    "word_count",
]
