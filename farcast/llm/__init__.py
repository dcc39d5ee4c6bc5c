"""Operators that prepare text for training language models, as Spark DataFrame jobs.

Each module holds one operator with its own general interface, and next to it the job that
applies it to a whole table. Operators read only the columns they name: further columns of
the input, whatever they are called, neither clash nor appear in the result unless the
docstring says that they are kept.
"""
