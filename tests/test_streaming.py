"""Stream ingest on small batch files written by the test (made-up players and clubs)."""

from __future__ import annotations

import os
import tempfile

from compare import assert_same_rows, rows_of
from made_up import batch, records
from squadlake.operators.roster import current_roster, stage
from squadlake.plans import jobs
from squadlake.plans.store import Warehouse
from squadlake.sources import tables
from squadlake.streaming.pages import extract_page_stream

def land(spark, folder, name, rows):
    records(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_page_stream_quarantines_as_the_batch_job_does(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, progress = os.path.join(root, "landing"), os.path.join(root, "progress")
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    pages = tables.squad_pages(spark, odd)
    # Later fetches arrive first.
    middle = pages.selectExpr("percentile(unix_micros(fetched_on), 0.5)").first()[0]
    for part in (f"unix_micros(fetched_on) > {middle}", f"unix_micros(fetched_on) <= {middle}"):
        pages.where(part).write.parquet(os.path.join(landing, str(len(part))))
        records_now = extract_page_stream(spark, landing, wh, progress)
    columns = ["url", "row_pos", "team", "season", "tokens", "reason"]
    want = rows_of(jobs.roster_rejects(spark, odd))
    assert want
    assert_same_rows(rows_of(wh.read("quarantine", "rejected_rows").select(*columns)), want)
    assert_same_rows(rows_of(records_now), rows_of(jobs.roster_extract(spark, odd)))
