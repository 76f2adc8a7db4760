"""Preparing text corpora for language-model training: quality, licences,
repeats, near-duplicates, secrets, personal data, benchmark leaks and packing.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any other columns) and a ``<name>_job(spark, data_dir)`` that applies it
to the ``documents`` table of a data folder.
"""
