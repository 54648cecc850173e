"""The session settings that tune the library, such as ``spark.creditloom.maxLevels``."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting that can be overridden in the session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Performance tuning options. These do not affect results.
HOT_KEY_ROWS = IntSetting("spark.creditloom.hotKeyRows", 50_000)
BROADCAST_KEYS = IntSetting("spark.creditloom.broadcastKeys", 100_000)
CHECKPOINT_ROUNDS = IntSetting("spark.creditloom.checkpointRounds", 100)
CURVE_ROUNDS = IntSetting("spark.creditloom.curveRounds", 50)

# Limits on data collected to the driver. Exceeding one raises an error that names the setting.
MAX_LEVELS = IntSetting("spark.creditloom.maxLevels", 65_536)
MAX_NODES = IntSetting("spark.creditloom.maxNodes", 2**22)
MAX_DELIVERIES = IntSetting("spark.creditloom.maxDeliveries", 1_000_000)
