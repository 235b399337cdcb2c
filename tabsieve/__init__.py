"""tabsieve: list matching, line editing, workbook handling and number lookup on Spark.

Every operator takes and returns a DataFrame (or a Column), so jobs compose
with the DataFrame API and run on any cluster Spark runs on.
"""

__version__ = "0.1.0"
