"""flatcast: apartment price estimation on Spark.

The package loads listing messages from a topic into a listings table, selects
a recent training window, codes locations, fits and tunes a linear price model
with Spark ML, and prices request messages in batch or as a stream, writing
answers to a topic and a table.  It also generates synthetic listings at scale.

Every function takes DataFrames or a SparkSession plus paths and options; the
package never creates a session of its own.
"""

__version__ = "0.1.0"
