"""Operators for preparing language-model training data, and the jobs that apply them.

Each module holds one operator with a general interface, taking and returning
DataFrames, and the job that runs it over the tables of a data folder. Nothing outside
this package imports it.
"""
