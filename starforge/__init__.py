"""starforge: an incremental car-sales star schema built on Spark DataFrames.

The library turns a flat sales feed into staging rows, loads new rows by
high-water mark into bronze and silver layers, and maintains four type-1
dimensions and one fact table.  Every step is a DataFrame-to-DataFrame
function so that Catalyst plans, prunes and pushes down the whole job.

Sub-packages:

* ``functions`` -- column expressions (model category, guarded ratio, strict
  integer conversion, CSV field splitting).
* ``sources`` -- versioned table store, layer and catalog I/O, landed files,
  JDBC staging.
* ``operators`` -- dimension and fact maintenance, incremental extraction,
  feed parsing, quality checks and reports.
* ``plans`` -- named jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming versions of staging and refresh.
"""

__version__ = "0.1.0"
