"""Training-data operators: from raw documents to packed token sequences.

Every operator takes a DataFrame and column names and returns a DataFrame; the
`*_job(spark, tables_dir)` functions run one over the stored tables.
"""
