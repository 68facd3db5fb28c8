"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a folder. Nothing else in the library imports
this subpackage.

Operators compute from ``struct("*")`` copies of their input rows or from
named columns only, so extra columns never clash with the ones they add.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these modules with them: executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
