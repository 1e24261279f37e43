"""Operators of a training-data pipeline over text, pages and embeddings.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``queries`` applies them with production settings to a folder of tables.
"""
