"""landspark: land-parcel analytics on Spark DataFrames.

Plots, map features and elevation pixels are read as DataFrames; geometry is
GeoJSON text that is parsed into nested coordinate arrays, exploded into edge
rows for per-edge arithmetic, and refined inside candidate pairs produced by
cell-keyed equi-joins. Everything runs as Spark SQL expressions, joins and
aggregates; no spatial library is needed.
"""

__all__ = ["config"]
