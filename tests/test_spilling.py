"""Ordered passes whose sorts spill to disk: rows that compare equal come back in another order."""

import os
import subprocess
import sys
from pathlib import Path

REPOSITORY = Path(__file__).resolve().parent.parent

AS_OF_JOIN = """
import tempfile
from collections import Counter
from pyspark.sql import SparkSession, functions as F
from dimweave.operators import reports

spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "4")
         .config("spark.shuffle.spill.numElementsForceSpillThreshold", "51")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="spilling-")).getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
day = F.expr("timestamp'2024-01-01' + make_interval(0, 0, 0, cast(day AS int))")
versions = (spark.range(20).select(F.col("id").alias("k"), F.explode(F.sequence(F.lit(0), F.lit(90), F.lit(10))).alias("day"))
            .withColumn("copies", F.when(F.col("day") % 30 == 0, 3).otherwise(1))
            .select("k", day.alias("startdate"), (day + F.expr("interval 10 days")).alias("enddate"),
                    F.concat_ws("-", "k", "day").alias("state"), F.explode(F.expr("array_repeat(1, copies)")).alias("copy"))
            .drop("copy"))
facts = spark.range(900).select((F.col("id") % 21).alias("k"), "id", (F.col("id") % 103).alias("day"))
facts = facts.select("k", "id", day.alias("at"))
found = reports.as_of_join(facts, versions, ["k"], "at", ["state"])
plain = facts.join(versions.withColumnRenamed("k", "vk"),
                   (F.col("k") == F.col("vk")) & (F.col("startdate") <= F.col("at")) & (F.col("at") < F.col("enddate")), "left")
count = lambda df: Counter(map(tuple, df.select("k", "id", "state").collect()))
assert count(found) == count(plain), (found.count(), plain.count())
"""


def test_as_of_join_keeps_every_row_of_repeated_versions_when_its_sort_spills():
    python_path = os.pathsep.join([str(REPOSITORY), os.environ.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", AS_OF_JOIN], env={**os.environ, "PYTHONPATH": python_path, "TZ": "UTC"},
                          capture_output=True, text=True)
    assert done.returncode == 0, "\n".join(done.stderr.splitlines()[-5:])
