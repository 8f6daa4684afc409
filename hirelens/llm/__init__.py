"""Preparation of text corpora for language-model training.

Each module holds one operator on document or conversation tables; ``queries``
applies them to the tables of a source folder.
"""
