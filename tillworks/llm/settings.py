"""Table access and production settings shared by the queries and the corpus pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)

# When it lists configuration, Spark redacts the value of any key that contains "secret".
SURROGATE_KEY_SETTING = "spark.tillworks.surrogate.secret"
_INSECURE_DEFAULT_KEY = "for trial runs only"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key, falling back to a public default if it is not set.

    The default is insecure: anyone can use it to verify a guess at an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so surrogates use a public trial key.",
            SURROGATE_KEY_SETTING,
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()
