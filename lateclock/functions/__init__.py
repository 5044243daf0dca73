"""Column expressions that use only Spark built-in functions and run in the JVM.

Building an expression takes several Py4J calls per operator, an overhead that streaming jobs would
incur on every micro-batch. Columns are immutable, so static expressions are built once and cached.
"""
