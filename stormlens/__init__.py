"""stormlens: Spark-native analytics for labelled, geocoded storm reports.

The library turns crowd-labelled damage and advice reports, and the raw
geotagged tweet stream they were drawn from, into the analyses a storm
dashboard needs: category counts, map points, casualty totals, damaged
infrastructure, per-state rankings, data-quality audits, approximate
sketches, text classifiers, location clustering and streaming views.

Every analysis is a function from DataFrames to a lazy DataFrame, so Spark's
optimizer plans the whole query. ``stormlens.jobs`` wires each analysis to a
folder of tables for batch runs.
"""

__version__ = "0.1.0"
