"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`crease.llm.queries`
applies them to whole tables.
"""
