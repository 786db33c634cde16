"""Operators that prepare web text for language-model training.

Every module offers its operator as functions on DataFrames and, below them,
the job that reads the tables it is meant for.
"""
