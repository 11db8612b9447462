"""Jobs that prepare a text corpus for language-model training.

Each module holds one job: the operator on DataFrames with its own parameters,
and a query of (spark, tables_dir) that applies it to a whole table.
"""
