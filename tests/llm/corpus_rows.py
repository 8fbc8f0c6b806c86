"""Made-up prose and id folds shared by the corpus tests."""

import zlib

from pyspark.sql import functions as F

PROSE = ("the quick brown fox jumps over the lazy dog while a small bird sings in the old tree near the river and "
         "people walk by without looking up at the pale morning sky")


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def fold_column(n):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n
