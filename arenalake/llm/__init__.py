"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables. Text is read in Arrow batches and worked on
as byte arrays; whatever an operator learns from the whole corpus is stored as
sorted arrays in the session's shared folder and memory-mapped by the tasks.
"""
