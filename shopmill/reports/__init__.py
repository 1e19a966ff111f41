"""Read-only reports on the warehouse and the raw documents.

Each report consists of a DataFrame transformation and a `(spark, data_dir)` query that applies it
to the datasets in a directory. The history dataset is the transaction table as loaded, including
duplicates and superseded versions; the facts dataset holds only each transaction's latest version.
"""
