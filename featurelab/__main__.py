"""Run one job over a folder of tables: ``python -m featurelab JOB TABLES_DIR [OUT_DIR]``.

Without OUT_DIR the first rows are shown; with it the whole result is written there as Parquet.
``python -m featurelab --list`` lists the jobs. ``python -m featurelab --land CSV_PATH TABLES_DIR`` adds
CSV files to the landed lines (``url_raw``) of a folder of tables.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from featurelab.operators.ingest import land_csv
from featurelab.plans.catalog import jobs
from featurelab.session import RECOMMENDED_CONF
from featurelab.sources.tables import table_path


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    name, tables_dir = argv[0], argv[1]
    builder = SparkSession.builder.appName(f"featurelab-{name}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if name == "--land":
        land_csv(spark, argv[1], table_path(argv[2], "url_raw"))
        spark.stop()
        return 0
    result = available[name](spark, tables_dir)
    if len(argv) > 2:
        result.write.parquet(argv[2])
    else:
        result.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
