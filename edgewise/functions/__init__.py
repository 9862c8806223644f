"""Scalar expression helpers.

Most take and return Spark SQL strings. These compose into a single expression, including inside lambdas, so a wide
expression needs one JVM call instead of one per node.
"""
