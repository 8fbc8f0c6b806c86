"""Logs that outlast an application: few rows per run, numbered on."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.sources.tables import hadoop_fs


def append_log(entries: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Append the few ``entries`` of one run to the log at ``path``, with run_id, seq and timestamp.

    ``seq`` goes on from the greatest one in the log; a log that isn't there yet starts at 1. Columns
    of ``schema`` that the entries lack are NULL. Returns the rows written.
    """
    spark = entries.sparkSession
    fs, folder = hadoop_fs(spark, path)
    last = spark.read.schema(schema).parquet(path).agg(F.max("seq")).first()[0] if fs.exists(folder) else None
    now = datetime.now(timezone.utc)
    run = {"run_id": f"run-{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:6]}", "timestamp": now}
    rows = [{**e.asDict(), **run, "seq": n} for n, e in enumerate(entries.collect(), (last or 0) + 1)]
    written = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    written.write.mode("append").parquet(path)
    return written
