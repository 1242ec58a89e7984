"""Text corpus preprocessing for language model training.

``jobs`` runs each operator over a directory of tables. The operators themselves take DataFrames:

- ``html_extraction``: main text extraction from web pages
- ``language_id``, ``quality``: classifiers trained on labelled documents
- ``jaccard_join``, ``embedding_dedup``, ``substring_dedup``: document and passage deduplication
- ``decontamination``: detection of documents that overlap with a benchmark
- ``personal_data``: detection of personal identifiers (PII) and the terms that reveal them
- ``token_counts``: token counts for every prefix
- ``mixing``: shuffled shards in which each source has its target weight

Multi-pass operators write their intermediate results to ``spark.checkpoint.dir``.
All randomness is derived from hashes and seeds, so a task retried after executor loss
produces the same rows.
"""
