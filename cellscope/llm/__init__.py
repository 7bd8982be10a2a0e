"""Operators that turn crawled text into language-model training data.

Each module holds one operator over DataFrames of documents or pages;
``queries`` applies them to the tables of a folder. Nothing else in cellscope
depends on this subpackage.
"""
