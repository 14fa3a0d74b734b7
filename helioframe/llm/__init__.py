"""Preparing text corpora for language-model training.

Every module holds one operator with a general interface; ``queries`` applies each of them to the
tables ``documents``, ``pages`` and ``embeddings`` below a root folder.

* ``pii`` - personal data spans, by weak supervision in Spark SQL expressions
* ``token_rollup`` - token totals kept current by signed deltas
* ``simhash`` - near-duplicate groups by exact comparison of SimHash fingerprints
* ``byte_bpe`` - byte-level BPE encoding and decoding
* ``language_id`` - language identification by sparse multinomial regression
* ``page_text`` - main text of web pages by a site style tree
* ``passage_quality`` - document quality by attention over passages
* ``repetition`` - repeated passages inside a text, by suffix array
* ``vector_search`` - exact inner-product top-k by columnar branch and bound
* ``packing`` - packing token sequences by best-two-fit
* ``vector_codes`` - short codes for vectors by Lloyd's algorithm on the entries that moved
* ``text_index`` - exact duplicates by an extendible-hash index
* ``lexical_search`` - ranked word search by impact-sorted lists
"""
