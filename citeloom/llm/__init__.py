"""Text corpus preparation for language model training.

The modules in this package are Spark jobs; ``kernels`` contains the NumPy code that their tasks
run. Nothing else in the library depends on this package.
"""
