"""Text corpus preprocessing for language model training.

These modules take and return DataFrames; ``kernels`` contains the per-block routines that run inside
their tasks. Nothing else in the library imports this package.
"""
