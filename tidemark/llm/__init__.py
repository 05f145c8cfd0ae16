"""Operators that turn a raw document corpus into clean training data.

Each module holds one operator with a general interface, and the function
``query(spark, folder)`` that applies it to the landed tables of a folder.
"""
