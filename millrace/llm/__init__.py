"""Text preprocessing for language model training. Nothing else in the library depends on this package.

``html.extraction``   main content extraction from web pages, using a bidirectional LSTM over text blocks
``url_filter``        URL filtering with allow and block rules, and a path template tree for unmatched URLs
``quality``           quality filtering with base rules and Jensen-Shannon distances to per-language profiles
``toxicity``          toxicity scoring with class-conditional Kneser-Ney models and shared backoff counts
``jaccard_join``      near-duplicate detection on shingle sets, using signature trees
``substring_dedup``   deduplication of repeated passages, using one FM-index per shard
``decontamination``   benchmark contamination detection, using suffix arrays of the training text
``pieces``            SentencePiece encoding (streaming Viterbi) and decoding
``sharding``          sharding with a per-shard byte limit, using extendible hashing
``training_order``    fixed-stride token files, shuffled with a keyed Feistel permutation

Operators take DataFrames with a ``text`` column; those that compare documents also require an integer ``doc_id``. They
return one row per input row and preserve all input columns, except that an output column overwrites an input column of
the same name. Some operators evaluate their input more than once, so it must be deterministic.
"""
