import os

import pytest
from pyspark.sql import functions as F
from tessera.plans.messages import decode_messages, hashtag_counts
from tessera.sources.tables import read_table
from tessera.streaming.__main__ import main as start_stream
from tessera.streaming.runner import read_current


def test_stream_goes_on_where_it_stopped(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "stream_messages")
    files, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    for part in range(2):
        log.where(F.col("kafka_offset") % 2 == part).write.mode("append").parquet(files)
        assert start_stream(["hashtag_counts", out, "--format", "parquet", "--path", files, "--once"]) == 0
    got = read_current(spark, out + "/changes", ["hashtag"], "hashtag string, n_messages bigint")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, hashtag_counts(decode_messages(log)).collect())) != []
    with pytest.raises(SystemExit):
        start_stream(["hashtag_counts", out, "--format", "parquet"])
