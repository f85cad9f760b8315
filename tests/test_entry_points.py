"""Entry points that take locations as parameters end where the jobs over the tables end."""

from __future__ import annotations

import os

from cantonal.plans.history import history_from_lines
from cantonal.plans.segmentation import run_segmentation, segmentation_from_root


def test_run_segmentation_writes_the_segment_table(spark, odd, tmp_path):
    history = str(tmp_path / "history")
    history_from_lines(spark, odd).write.partitionBy("year").parquet(history)
    target = str(tmp_path / "segments")
    written = run_segmentation(spark, history, os.path.join(odd, "population.parquet"), target, k=3)
    expected = segmentation_from_root(spark, odd, k=3)
    cols = ["province", "canton", "population", "total_purchases", "total_sales", "ward_cluster"]
    assert written.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert written.count() == expected.count()
    assert {r.kmeans_cluster for r in written.collect()} == {0, 1, 2}
