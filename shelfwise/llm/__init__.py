"""Text corpus preprocessing for language model training.

* ``quality``, ``toxicity``: classifiers trained on document labels.
* ``exact_dedup``, ``near_dedup``: exact and near-duplicate removal.
* ``url_filter``, ``licenses``, ``decontamination``: filters that exclude data from training.
* ``chat``, ``packing``, ``sharding``: output formatting and layout for the trainer.
* ``queries``: entry points that run each operator on a directory of input tables.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite any
input columns of the same name and preserve all others.
"""
