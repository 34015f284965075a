"""DataFrame building blocks: predicates, ordered computations without single-task windows,
BM25 scoring, row patches, external lookups and bulk delivery."""
