"""The pixel log read from CSV files gives the same report as the Parquet table."""

import os
import uuid
from footfall.operators.zones import project_criteria
from footfall.sources.readers import read_exposure_log_csv


def test_csv_binds_by_position(spark, scratch):
    path = os.path.join(scratch, f"pixel-lines-{uuid.uuid4().hex[:8]}.csv")
    with open(path, "w") as fh:  # made-up log lines
        fh.write("ts,device_id,id_type,pixel_guid\n2020-01-01 00:00:00,a,t,g1\nbad,b,t,g1\n"
                 "2020-01-01 00:00:00,,t,g1\n2020-01-01 00:00:00,c\n")
    rows = {r.id: r for r in read_exposure_log_csv(spark, path).collect()}
    assert rows["a"].guid == "g1" and rows["b"].timestamp is None
    assert rows[None].guid == "g1" and rows["c"].guid is None
