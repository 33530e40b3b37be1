"""The batch jobs.

Each module has transformations from DataFrames to a DataFrame, and jobs built on them. A job takes
the session and a ``source`` of input tables. If it stores anything, it also takes an ``output``
lake, and writes to a new one in the shared scratch folder when it is given none.
"""
