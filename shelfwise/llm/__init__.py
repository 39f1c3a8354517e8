"""Jobs that prepare text for training language models.

Each module holds one operator over a table of documents or web pages, and the
job functions of ``(spark, folder)`` that apply it to a folder's whole tables.
"""
