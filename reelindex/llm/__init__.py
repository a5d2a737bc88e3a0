"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. Nothing else in the package imports this one.
"""
