"""Round trips through the file forms of the raw inputs: the export as a
headed CSV and odds snapshots as JSON array files."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from boutlake.operators import history as hist
from boutlake.sources.tables import read_table


def test_csv_load_into_store_is_repeatable(spark, small_dir):
    from boutlake.plans.history import load_fights, load_history_csv
    from boutlake.sources.tables import new_workspace

    raw = read_table(spark, small_dir, "fight_history_raw")
    folder = tempfile.mkdtemp(prefix="export-")
    raw.orderBy("line_no").toPandas().drop(columns=["line_no"]).to_csv(os.path.join(folder, "export.csv"), index=False)
    root = new_workspace(spark, "test_csv_load")
    n = load_history_csv(spark, folder, root)
    assert n == load_fights(spark, small_dir).count()
    assert load_history_csv(spark, folder, root) == 0
    assert load_history_csv(spark, folder, root, replace=True) == n
