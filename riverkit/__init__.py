"""riverkit: sensor-stream, text and message-topic analytics as Spark DataFrame operators.

Operators are plain functions from DataFrames to DataFrames, composable with
``DataFrame.transform``; most run unchanged on batch and streaming DataFrames.
"""

__version__ = "0.1.0"
