"""Repeats in a stream are dropped without remembering every landing for ever."""

from __future__ import annotations

import time

from metaweave.streaming.oai_stream import without_repeats


def test_state_levels_off_and_near_repeats_are_dropped(spark, tmp_path):
    sizes = []
    for step in range(5):
        # Made-up landings: each batch brings 50 new ones, each twice, and repeats 10 of the one before.
        ids = [i for i in range(max(step * 50 - 10, 0), step * 50 + 50) for _ in range(2)]
        spark.createDataFrame([(i,) for i in ids], "landing_id bigint").write.mode("append").parquet(f"{tmp_path}/in")
        stream = without_repeats(spark.readStream.schema("landing_id bigint").parquet(f"{tmp_path}/in"), "4 seconds")
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out")
        query.awaitTermination()
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        if step == 1:
            found = sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/out").collect())
            assert found == list(range(100))
            time.sleep(10)
    assert sizes[1] == 100
    assert sizes[4] < 250
    stored = [r[0] for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert set(stored) == set(range(250))
