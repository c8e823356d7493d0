"""Order-independent fingerprints of texts that add up, with DataFrame operations alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 2
SHIFTS = 32
LANES = 0x0000000100000001  # lowest bit of both 32-bit counters in a long
PASSAGE_END = r"(?<=[.\n])"


def fingerprints(rows: DataFrame, by: list[str], text_col: str) -> DataFrame:
    """(`by`, fingerprint) where fingerprint sums wide vectors hashed from the text's passages.

    A text is cut after each line break and full stop. Each passage hashes to 128 bits, and each bit has
    a counter modulo 2**32, two to a long; the last element counts the passages. The sum does not
    depend on their order, and it is a homomorphism: `combined` adds or takes away passages without the
    text. Equal texts have equal fingerprints; null is the empty text, one empty passage. `by` must name
    a text; rows with equal values are summed together.
    """
    passages = rows.select(*by, F.explode(F.split(F.coalesce(text_col, F.lit("")), PASSAGE_END)).alias("passage"))
    hashed = passages.select(*by, *(F.xxhash64("passage", F.lit(i)).alias(f"h{i}") for i in range(HASHES)))
    sums = [F.sum(F.shiftrightunsigned(f"h{i}", j).bitwiseAND(F.lit(LANES))).alias(f"s{i}_{j}")
            for i in range(HASHES) for j in range(SHIFTS)]
    names = [f"s{i}_{j}" for i in range(HASHES) for j in range(SHIFTS)]
    return hashed.groupBy(*by).agg(*sums, F.count("*").alias("passages")).select(*by, F.array(*names, "passages").alias("fingerprint"))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of the passages of both, or with sign -1 of `a` without those of `b`."""
    return F.zip_with(a, b, lambda x, y: x + sign * y)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the estimated share of passages two fingerprints have in common, 1 if they are equal.

    A counter less half the passages is a random projection of the passage counts, so the products of two
    fingerprints' counters estimate how many passages they share, within about 0.1.
    """
    def centred(v: Column) -> Column:
        lanes = F.flatten(F.transform(F.slice(v, 1, HASHES * SHIFTS), lambda x: F.array(
            x.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(x, 32))))
        n = F.element_at(v, -1)
        return F.transform(lanes, lambda x: (2 * x - n).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    x, y = centred(a), centred(b)
    near = 2 * product(x, y) / (product(x, x) + product(y, y))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)), F.lit(0.0)))


def printed(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
