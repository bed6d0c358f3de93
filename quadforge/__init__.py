"""quadforge: RDF graph data work on Spark DataFrames.

Tables become statements, statements are matched with parameterised graph
patterns, change logs and transactions are applied as set operations, SPARQL
result documents are decoded in batch or as a stream, and results are written
as CSV, JSON, statement text and update requests.  Every operator is a
function over DataFrames, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
