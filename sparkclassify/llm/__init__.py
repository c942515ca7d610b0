"""Operators that prepare large text collections for language-model training.

Every operator takes DataFrames with an integer document id and a text column and
returns DataFrames or column expressions; the jobs over a folder of tables are in
:mod:`sparkclassify.llm.jobs`. Nothing else in the library imports this package.
"""
