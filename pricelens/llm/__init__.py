"""Preparation of language-model training data as Spark jobs.

Each module holds one operator with a general interface and one ``..._job`` that
applies it to a stored table with production parameters:

* ``language_id``     -- language of each text by family, then pairwise linear classifiers
* ``near_duplicates`` -- groups of near-identical texts by one-permutation MinHash
* ``repeated_spans``  -- removal of long byte strings that occur more than once
* ``decontamination`` -- passages of an evaluation set found by latent semantic search
* ``packing``         -- documents packed into fixed-length training sequences
* ``token_files``     -- token ids in Parquet files made for selective reads
* ``chat_format``     -- conversations as marked-up text with a loss mask
* ``fingerprints``    -- syncmer fingerprints of texts
* ``lm_scoring``      -- log-probability of texts under a byte-context model
* ``html_text``       -- main text of web pages
* ``collocations``    -- word groups that stand together more often than their parts suggest
* ``vector_search``   -- exact nearest vectors by inner product, on a bit-sliced index
* ``middle_fill``     -- texts rearranged for learning to fill in their middle

``bytetext``, ``tokens``, ``components`` and ``tables`` are shared helpers.
"""
