"""Preparation of text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames:

==================  ==========================================================
decontaminate       finds benchmark passages in documents (Wu-Manber search)
packing             packs token pieces into fixed-length sequences
warc                writes, indexes and reads web archives
repeated_lines      drops lines that repeat across documents
simhash             groups near copies by fingerprint distance
toxicity            scores abusive clauses with a weighted pattern grammar
pseudonyms          replaces personal numbers and dates within their format
token_files         stores token ids as canonical Huffman codes
repeated_bytes      removes long byte strings that occur elsewhere
exact_copies        groups texts that are equal but for white space
alignment           aligns the token ids of two tokenizers
licenses            finds licence and rights notices
whitening           turns embeddings into uncorrelated components
==================  ==========================================================

``queries`` applies every operator to the tables of a corpus folder.
Intermediate tables go to the folder in ``spark.checkpoint.dir``.
"""
