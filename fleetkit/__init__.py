"""fleetkit: delivery-fleet routing, spatial and telemetry analytics on Spark.

Every job takes a SparkSession and input/output paths and is expressed with
DataFrame / SQL / Structured Streaming primitives so that Catalyst plans it
and the work scales with the cluster.
"""

__version__ = "0.1.0"
