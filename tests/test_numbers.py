"""Prime counts per range against trial division."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.plans.numbers import _segments, count_primes, passes_miller_rabin


def _is_prime(n):
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def test_counts_equal_trial_division(spark):
    ranges = [(1, 100, 10000), (2, -5, 2), (3, 9, 8), (4, 2, 2), (5, 10**12, 10**12 + 60), (6, None, 5), (7, 0, 50)]
    rows = spark.createDataFrame(ranges, "range_id long, lo long, hi long")
    got = {r.range_id: r.n_primes for r in count_primes(rows, segment=64).collect()}
    assert got[1] == 1204
    assert got == {i: sum(map(_is_prime, range(lo, hi + 1))) if lo is not None else 0 for i, lo, hi in ranges}


def test_wide_ranges_are_cut_and_repeated_ones_kept(spark):
    rows = spark.createDataFrame([(1, 0, 1000), (1, 0, 1000), (None, 5, 7), (2, 2**63 - 9, 2**63 - 1)], "range_id long, lo long, hi long")
    parts = _segments(rows, 100).filter("range_id = 1").orderBy("start").select("start", "end", "copies").collect()
    assert [tuple(p) for p in parts] == [(k, min(k + 99, 1000), 2) for k in range(2, 1001, 100)]
    assert _segments(rows, 100).filter("range_id = 2").agg(F.sum(F.col("end") - F.col("start"))).first()[0] == 8
    got = Counter(tuple(r) for r in count_primes(rows.filter("hi < 5000"), segment=100).collect())
    assert got == Counter({(1, 0, 1000, 168): 2, (None, 5, 7, 2): 1})


def test_numbers_beyond_the_sieve_are_tested_exactly(spark):
    assert [n for n in range(39, 20000, 2) if passes_miller_rabin(n)] == [n for n in range(39, 20000, 2) if _is_prime(n)]
    # 2**61 - 1 is prime, the next is a strong pseudoprime to the first nine primes, and then comes the square of a prime.
    assert [passes_miller_rabin(n) for n in (2**61 - 1, 3825123056546413051, 2147483647**2)] == [True, False, False]
    rows = spark.createDataFrame([(1, 2**61 - 1, 2**61 - 1), (2, 2**62 - 60, 2**62), (3, 2**63 - 26, 2**63 - 1)], "range_id long, lo long, hi long")
    # The largest primes below 2**62 are 2**62 - 57 and - 87; below 2**63 they are 2**63 - 25 and - 165.
    assert sorted(tuple(r)[::3] for r in count_primes(rows).collect()) == [(1, 1), (2, 1), (3, 1)]
