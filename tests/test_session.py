"""Intermediate tables leave nothing behind but themselves."""

import time

from refundlens.session import materialize


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}


def test_shuffle_files_go_once_a_table_is_written(spark):
    before = _shuffle_files(spark)
    df = spark.range(1000).repartition(5, "id").groupBy("id").count()
    table = materialize(df)
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert table.count() == df.count() == 1000
