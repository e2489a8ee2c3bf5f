"""Column expressions that use only built-in Spark functions and run in the JVM.

Expressions applied to dozens of columns take a column name and are written in SQL: Spark parses
the string in one JVM call, whereas the Column API makes one call per operator.
"""
