"""marketlake: a Spark-native daily market-data lakehouse.

Raw price bars land as timestamped CSV snapshots (Bronze). They are typed,
deduplicated and validated into one row per ticker and day (Silver), turned into
per-ticker rolling metrics (Gold), published as tables, profiled and ranked, and
finally rendered into prompts for batch inference with a language model.

Every stage is a plain function from DataFrames to a DataFrame, so the whole
refresh stays one lazy Spark plan until something is written.
"""

__version__ = "0.1.0"
