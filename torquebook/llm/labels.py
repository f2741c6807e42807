"""Settings for joins of documents with the ids of labelled ones, and with word counts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(32 << 20),
}


@contextmanager
def _set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def filtered_early(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, joins that shuffle drop documents without a label before their texts are sent.

    Spark builds a Bloom filter of the labelled ids for that. It takes 4 MB
    however many ids there are, and the join stays exact. By default Spark
    does so only when it reads 10 GB or more. Jobs must run inside the block.
    """
    return _set(spark, _FILTER)


def full_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, shuffled partitions grow to the advisory size instead of one for every free core.

    Sums per document are then spread over fewer partial results.
    """
    return _set(spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
