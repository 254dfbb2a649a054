"""lodestar: split, train, evaluate and score tables and streams on Spark.

The library is a set of plain functions from DataFrame to DataFrame (or to a
fitted MLlib model).  ``sources`` reads and writes delimited text, CSV and
message folders; ``functions`` holds column expressions; ``operators`` holds
the relational and learning operators; ``streaming`` holds the record-topic
scorer; ``plans`` wires them into the end-to-end jobs over the rating and
survey tables.
"""

__version__ = "0.1.0"
