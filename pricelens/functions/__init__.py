"""Column expressions: price parsers, text cleaning, times and listing identity.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""
