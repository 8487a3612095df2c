"""Named jobs of the warehouse load. Each is a function ``(spark, root) -> DataFrame`` where
``root`` is the folder holding the raw input tables (``<name>.parquet``)."""
