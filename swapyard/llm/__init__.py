"""Preparation of training text: quality, language, licences, duplicates,
benchmark leaks, link trust, chat formatting and packing.

Every operator takes DataFrames and column names and returns a DataFrame.
``queries`` applies them to the document, page and conversation tables.
"""
