"""Text corpus preprocessing for language model training.

| Module | Purpose |
|---|---|
| ``language`` | Detect each document's language |
| ``toxicity`` | Score documents for toxicity |
| ``licenses`` | Detect license notices |
| ``url_filter`` | Filter pages using URL rules and a blocklist |
| ``decontamination`` | Detect and remove benchmark passages |
| ``near_dedup`` | Cluster near-duplicate documents |
| ``embedding_dedup`` | Cluster near-duplicate embeddings |
| ``substring_dedup`` | Remove long substrings that appear in an earlier document |
| ``mixing`` | Upsample and downsample sources to their target weights |
| ``sharding`` | Assign rows to shards, allowing the shard count to grow |
| ``periodic_runs`` | Detect and collapse consecutively repeated text |
| ``search_index``, ``lexical_search`` | Rank documents for queries with BM25 |
| ``byte_pairs`` | Encode text to BPE token IDs and decode it back |

``queries`` applies these to a data directory. No other part of the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
