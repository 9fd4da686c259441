"""Operators that prepare text for training language models.

``jobs`` runs each operator over a folder of stored tables;
``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
