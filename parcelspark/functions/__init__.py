"""Column expressions for the listing cleaning rules.

Every function here returns a ``pyspark.sql.Column`` built from built-in expressions
(higher-order array functions included), so the rules run inside the JVM with no
Python evaluation and can be combined freely in one ``select``.
"""
