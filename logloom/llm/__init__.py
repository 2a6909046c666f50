"""Operators that turn a table of documents into training data for language models.

* ``toxicity``: score texts with a string-kernel support vector machine
* ``quality``: filter out texts whose character and common-word distributions are atypical for their language
* ``licenses``: detect license notices by sentence-level matching
* ``jaccard_join``: find near-duplicates with a prefix-tree join of word n-gram sets
* ``suffix_dedup``: remove duplicate passages, found by suffix sorting
* ``hamming_search``: exact nearest neighbor search over binary codes
* ``permutation_index``: approximate maximum inner product search using pivot permutations
* ``periodic_runs``: detect and collapse runs of repeating word sequences
* ``manifest``: compute a single corpus digest, and generate or verify per-document proofs against it
* ``token_counts``: count tokens, splitting very large documents across tasks
* ``mixing``: upsample documents so that sources reach their target weights
* ``packing``: pack fixed-length token sequences with minimal padding
* ``sharding``: assign documents to shards that support cheap incremental additions
* ``queries``: run each operator on a directory of Parquet tables

A document is a row with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise, null
text is treated as empty, null or duplicate ids are handled like any other id, each row is a separate
document, and empty input produces empty output. Operators that add columns overwrite input columns
of the same name and pass all others through, regardless of their names.
"""
