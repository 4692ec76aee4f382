"""Preparation of text corpora for language-model training.

Nothing else in the library imports this subpackage.  It needs ``numpy``,
``pyarrow`` and, for the tokenizing operators, ``tokenizers`` and
``sentencepiece``.
"""
