"""ledgerlens: cleaning and analysing business tables with Spark DataFrames.

The package is layered:

* ``functions``  column expressions (number parsing, rates, text splitting, calendar labels);
* ``operators``  table-level transforms that take and return DataFrames;
* ``sources``    reading, checking and publishing tables;
* ``plans``      the retail, epidemic and housing jobs built from the operators;
* ``streaming``  incremental versions of the epidemic and housing jobs.
"""

__version__ = "0.1.0"
