"""Size thresholds that control how work is distributed. Each can be overridden in the session configuration.

They only select the execution strategy and never change an exact result.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table. Larger tables are shuffled.
BROADCAST_BYTES = Setting("spark.vicinage.broadcastBytes", 32 << 20)

# Maximum size of the Bloom filter that is broadcast when the key set itself is too large. Uses two bytes per key.
FILTER_BYTES = Setting("spark.vicinage.filterBytes", 64 << 20)

# Maximum number of queries to broadcast. Each task then scores all of them against all of its records.
BROADCAST_QUERIES = Setting("spark.vicinage.broadcastQueries", 32_768)

# Target row count and size for each side of a block join tile.
TILE_ROWS = Setting("spark.vicinage.tileRows", 16_384)
TILE_BYTES = Setting("spark.vicinage.tileBytes", 32 << 20)

# A collection is searched directly if it has at most DIRECT_ROWS ** 2 pairs, or one side has at most DIRECT_ROWS / 4
# rows. Larger searches are partitioned into cells of about JOIN_CELL_ROWS records.
DIRECT_ROWS = Setting("spark.vicinage.directRows", 65_536)
JOIN_CELL_ROWS = Setting("spark.vicinage.joinCellRows", 2_048)

# Skew threshold: a join key with more rows than this is split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.vicinage.hotKeyRows", 100_000)

# Target size of a bucket of stored records. A bulk lookup reads at least the whole bucket of each key.
BUCKET_BYTES = Setting("spark.vicinage.bucketBytes", 64 << 20)

# Maximum input size per streaming micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = Setting("spark.vicinage.batchBytes", 4 << 30)

# Number of state partitions, fixed permanently when a stream first starts. If 0, a cluster uses its shuffle
# partition count and a local session uses at most one partition per core.
STATE_PARTITIONS = Setting("spark.vicinage.statePartitions", 0)
