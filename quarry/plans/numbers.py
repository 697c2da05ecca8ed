"""Jobs over integer ranges."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

# The code below travels to Spark's workers with the job, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Segments that a row is cut into at once.
BLOCK = 4096
# Primes above this aren't used for sieving; what they would strike out is tested number by number.
LARGEST_SIEVED = 1 << 22
# Miller-Rabin with the first twelve primes as bases is exact for all 64-bit numbers (Sorenson and Webster 2015).
WITNESSES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)


def passes_miller_rabin(n: int) -> bool:
    """Whether an odd ``37 < n < 2**64`` is prime."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in WITNESSES:
        power = pow(base, (n - 1) >> twos, n)
        if power in (1, n - 1):
            continue
        for _ in range(twos - 1):
            power = power * power % n
            if power == n - 1:
                break
        else:
            return False
    return True


def _segments(ranges: DataFrame, length: int) -> DataFrame:
    """``range_id, lo, hi, copies, start, end``: the parts of each distinct range, nulls for an empty one."""
    distinct = ranges.groupBy("range_id", "lo", "hi").agg(F.count("*").alias("copies"))
    cut = distinct.withColumns({"start": F.greatest("lo", F.lit(2).cast("long")), "end": F.col("hi")})
    cut = cut.withColumn("start", F.when(F.col("lo").isNotNull() & (F.col("start") <= F.col("end")), F.col("start")))
    for size in (length * BLOCK, length):
        starts = F.when(F.col("start").isNotNull(), F.sequence("start", "end", F.lit(size).cast("long")))
        cut = cut.select("range_id", "lo", "hi", "copies", "end", F.explode_outer(starts).alias("start"))
        cut = cut.withColumn("end", F.col("start") + F.least(F.lit(size - 1), F.col("end") - F.col("start")))
    return cut


def count_primes(ranges: DataFrame, segment: int = 1 << 20) -> DataFrame:
    """``range_id, lo, hi, n_primes`` for ranges that include both ends.

    Ranges are cut into segments of bounded length, which are dealt evenly to all tasks and
    sieved by the primes up to the root of their end or ``LARGEST_SIEVED``. Numbers left above its
    square are tested one by one. So neither memory nor the longest task follows the widest
    range or the largest number. Empty ranges, and those with a null end, count no prime.
    Overlapping and repeated ranges are each counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = np.array([2, 3], dtype=np.int64)

        def primes_to(root: int) -> np.ndarray:
            nonlocal small
            if small[-1] < root:
                size = max(root, 2 * int(small[-1])) + 1
                prime = np.ones(size + 1, dtype=bool)
                prime[:2] = False
                for p in range(2, int(size**0.5) + 1):
                    if prime[p]:
                        prime[p * p :: p] = False
                small = np.flatnonzero(prime)
            return small[: np.searchsorted(small, root, side="right")]

        def count(start: int | None, end: int | None) -> int:
            if start is None or end is None:
                return 0
            prime = np.ones(end - start + 1, dtype=bool)
            root = math.isqrt(end)
            for p in primes_to(min(root, LARGEST_SIEVED)).tolist():
                prime[max(p * p, -(-start // p) * p) - start :: p] = False
            if root <= LARGEST_SIEVED:
                return int(prime.sum())
            return sum(start + i <= LARGEST_SIEVED**2 or passes_miller_rabin(start + i) for i in np.flatnonzero(prime).tolist())

        for batch in batches:
            found = [count(a, b) for a, b in zip(batch.column("start").to_pylist(), batch.column("end").to_pylist())]
            columns = [batch.column(c) for c in keys]
            yield pa.record_batch([*columns, pa.array(found, pa.int64())], [*keys, "n_primes"])

    keys = ["range_id", "lo", "hi", "copies"]
    # A given number of partitions, as adaptive execution would join these few bytes into one.
    tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = _segments(ranges, segment).repartition(tasks).mapInArrow(run, "range_id long, lo long, hi long, copies long, n_primes long")
    summed = counted.groupBy(*keys).agg(F.sum("n_primes").alias("n_primes"))
    repeated = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    return summed.select("range_id", "lo", "hi", "n_primes", repeated).drop("copy")


def prime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of primes in every range of the ``integers`` table."""
    return count_primes(read_table(spark, data_dir, "integers"))
