"""Preparation of text corpora for training language models: license and secret scans, language
identification, toxicity scores, exact and near de-duplication, tokenization, sequence packing,
chat formatting and exact vector search."""
