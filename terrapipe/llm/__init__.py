"""Jobs that prepare a text corpus for training language models.

Each module holds one operator: a function over any DataFrame of texts, and a
query function ``(spark, data_dir)`` that applies it to the ``documents`` (or
``embeddings``) table of a data folder.
"""
