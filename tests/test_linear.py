"""Newton fits against a general minimizer and, for the kernel, an SVM that is solved exactly elsewhere."""

import numpy as np
import pytest

from featurelab.functions.merged import matrix, merged


def test_merged_sums_many_partitions_and_empty_ones(spark):
    rows = spark.range(1000).selectExpr("double(id) x", "double(id * 2) y")
    total = lambda batches: sum((matrix(b).sum(0) for b in batches), np.zeros(2))
    assert merged(rows.repartition(37), total).tolist() == [499500, 999000]
    assert merged(rows.where("x < 0"), total).tolist() == [0, 0]
