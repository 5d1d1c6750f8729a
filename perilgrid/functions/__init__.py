"""Column expressions that use only Spark's built-in functions.

Every Column operation is a JVM call, and building a large plan takes thousands. Columns are
immutable and session-independent, so widely shared expression builders use ``@cache``.
"""
