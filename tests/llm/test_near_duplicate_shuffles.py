"""Near-duplicate jobs move few of the texts, and none of the documents that need no comparison."""

import json
import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.selection import maybe_listed, surely_unlisted

ROOT = str(Path(__file__).resolve().parents[2])
JOB = """
import sys
from pyspark.sql import SparkSession
from ledgerline.llm import near_duplicates

job, folder = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4")
    .config("spark.sql.autoBroadcastJoinThreshold", "-1")
    .config("spark.checkpoint.dir", f"{folder}/shared")
    .config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.dir", f"file://{folder}/events")
    .config("spark.eventLog.rolling.enabled", "false")
    .config("spark.eventLog.compress", "false")
    .getOrCreate()
)
docs = spark.read.schema("doc_id long, text string").json(f"{folder}/docs.json")
getattr(near_duplicates, job)(docs).write.parquet(f"{folder}/out")
spark.stop()
"""


@pytest.mark.parametrize("job, rows", [("near_duplicates", 301), ("one_per_group", 300)])
def test_texts_that_meet_no_other_are_not_shuffled(spark, scratch, job, rows):
    # Made-up texts of random words; only the last one is a near copy.
    rng = random.Random(5)
    texts = [" ".join(f"{rng.getrandbits(32):08x}" for _ in range(2000)) for _ in range(300)]
    texts.append(texts[7] + " and one more line")
    os.makedirs(f"{scratch}/events")
    with open(f"{scratch}/docs.json", "w") as file:
        file.writelines(json.dumps({"doc_id": i, "text": text}) + "\n" for i, text in enumerate(texts))
    subprocess.run(
        [sys.executable, "-c", JOB, job, scratch], check=True, env=os.environ | {"PYTHONPATH": ROOT}, cwd=ROOT
    )

    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == rows
    if job == "near_duplicates":
        assert [tuple(r) for r in out.filter("NOT kept").select("doc_id", "component_id").collect()] == [(300, 7)]
    else:
        assert out.filter("doc_id = 300").isEmpty()
    shuffled = 0
    for path in Path(scratch, "events").iterdir():
        for event in map(json.loads, path.read_text().splitlines()):
            metrics = event.get("Task Metrics") or {}
            shuffled += metrics.get("Shuffle Write Metrics", {}).get("Shuffle Bytes Written", 0)
    assert 0 < shuffled < 0.2 * sum(map(len, texts))


@pytest.mark.parametrize("kind", ["long", "string"])
def test_listed_rows_are_found_and_the_others_kept_apart(spark, kind):
    number = F.when(F.col("id") % 50 != 0, F.col("id") - 1000)
    rows = spark.range(3000).select(number.cast(kind).alias("key"), F.lit(1).alias("word"))
    ids = rows.filter("key IS NOT NULL AND CAST(key AS long) % 7 = 0").select("key")
    found, rest = maybe_listed(rows, "key", ids), surely_unlisted(rows, "key", ids)
    assert found.join(ids, "key", "left_semi").count() == ids.count()
    assert found.count() < ids.count() + 10
    assert sorted(map(str, found.unionByName(rest).collect())) == sorted(map(str, rows.collect()))
