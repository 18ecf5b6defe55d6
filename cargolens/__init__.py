"""cargolens: distributed profiling, cleaning, feature preparation, regression and batch
scoring of shipment freight-cost tables on Apache Spark.

Every operator takes and returns Spark DataFrames; fitted state that reaches the driver is
model-sized (fill values, levels, p x p cross-product matrices, tree splits), never rows.
"""

__version__ = "0.1.0"
