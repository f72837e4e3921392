"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables.
Nothing outside this subpackage depends on it.

==================  =========================================================================
Module              Operator
==================  =========================================================================
decontamination     Detect and drop documents that contain benchmark items
segmentation        Sample SentencePiece segmentations reproducibly, and decode them
substring_dedup     Remove passages that already occur in an earlier document
neighbours          Run maximum inner product search over embeddings
toxicity            Score texts by k-nearest-neighbour voting over labelled examples
sharding            Assign rows to balanced shards using consistent hashing
quality             Score texts with gradient-boosted trees on text statistics
url_filter          Classify URLs using site rules and a weighted vocabulary
simhash             Cluster near-duplicate documents and keep one per cluster
token_counts        Count tokens exactly without encoding whole texts
==================  =========================================================================
"""
