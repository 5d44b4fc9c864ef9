"""Stream scoring: restart from the checkpoint loses and repeats nothing."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from riskcards.plans import stream_scoring as ss
from riskcards.plans import woe as wp


def test_stream_resumes_without_loss_or_duplication(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "applications.parquet"))
    half = table.num_rows // 2
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="scores-", dir="/tmp")
    pq.write_table(table.slice(0, half), os.path.join(landing, "applications-0001.parquet"))
    first = ss.score_applications_stream(spark, sf0001, source_dir=landing, output_dir=out).count()
    assert first == half
    # A second file arrives; the restarted query scores only the new rows.
    pq.write_table(table.slice(half), os.path.join(landing, "applications-0002.parquet"))
    got = ss.score_applications_stream(spark, sf0001, source_dir=landing, output_dir=out).toPandas()
    assert len(got) == table.num_rows and got["SK_ID_CURR"].is_unique
    # Running again with nothing new changes nothing.
    again = ss.score_applications_stream(spark, sf0001, source_dir=landing, output_dir=out).count()
    assert again == table.num_rows
    batch = wp.score_from_woe(spark, sf0001).toPandas().set_index("SK_ID_CURR").sort_index()
    got = got.set_index("SK_ID_CURR").sort_index()
    assert np.allclose(got[["logit", "score", "prob"]].to_numpy(), batch[["logit", "score", "prob"]].to_numpy())


def test_table_that_is_a_single_file(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/applications.parquet").toPandas()
    table.to_parquet(f"{tmp_path}/applications.parquet")
    table.to_parquet(f"{tmp_path}/applications-old.parquet")  # another file of the folder, not part of the table
    got = ss.score_applications_stream(spark, str(tmp_path), output_dir=f"{tmp_path}/out").toPandas()
    assert sorted(got["SK_ID_CURR"]) == sorted(table["SK_ID_CURR"])


def test_table_in_a_folder_keeps_the_first_scorecard(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/applications.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/data/applications.parquet")
    out = f"{tmp_path}/out"
    first = {r.SK_ID_CURR: r.score for r in ss.score_applications_stream(spark, f"{tmp_path}/data", output_dir=out).collect()}
    assert len(first) == table.count()
    # The batch table changes: new rows whose outcomes would give other bins.
    table.selectExpr("* EXCEPT (SK_ID_CURR, TARGET)", "SK_ID_CURR + 10000000 AS SK_ID_CURR", "1 - TARGET AS TARGET").write.mode("append").parquet(f"{tmp_path}/data/applications.parquet")
    both = {r.SK_ID_CURR: r.score for r in ss.score_applications_stream(spark, f"{tmp_path}/data", output_dir=out).collect()}
    assert len(both) == 2 * len(first)
    assert all(both[i] == both[i + 10_000_000] == s for i, s in first.items())
