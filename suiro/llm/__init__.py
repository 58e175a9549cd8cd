"""Preparation of training text for language models.

Each module holds one operator over a table of documents and the queries that
apply it to whole stored tables:

* ``langid``    - language of a text by nearest clustered centroid
* ``bpe``       - byte-level BPE encoding and decoding
* ``mixing``    - sampling sources, languages and topics to target weights
* ``exact``     - exact duplicates by a tree merge of digest runs
* ``quality``   - quality scores from learned subword embeddings
* ``simhash``   - near duplicates by 64-bit fingerprints
* ``minhash``   - order-sensitive document fingerprints
* ``repeats``   - removal of passages that repeat earlier ones
* ``suffixes``  - removal of every long byte string that occurs more than once
* ``urls``      - allow and block rules over page addresses
* ``whitening`` - whitened embeddings from an exact covariance
* ``lexical``   - ranked search by words
* ``scoring``   - log-probabilities under a backoff automaton

``storage``, ``buffers`` and ``components`` are shared helpers.
"""
