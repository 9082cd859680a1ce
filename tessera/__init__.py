"""tessera: text, table, stream, regression and graph analytics on Spark DataFrames.

Every public operator takes and returns DataFrames (or Columns) and leaves
planning to Catalyst: tokenizers are JVM regular expressions, counts use
partial (map-side) aggregation, and nothing that grows with the input is
collected to the driver.
"""

__version__ = "0.1.0"
