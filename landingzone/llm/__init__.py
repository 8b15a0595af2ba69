"""Operators for preparing training text: documents and web pages in, cleaned and packed text out.

Every operator takes DataFrames and returns DataFrames; none of them needs the rest of the library's jobs.
"""
