"""Operators for preparing language-model training data, and the jobs that run them.

Task code is pickled by value, so executors need numpy, pyarrow and the tokenizer
libraries but not this package.
"""

from thermoflow.functions.shipping import ship_by_value

ship_by_value(__name__)
