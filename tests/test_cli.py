"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import json
import os
import tempfile

from stormlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"advice_counts", "sub_events", "stream_advice_counts"} <= listed
    assert listed == set(available_jobs())


def test_writes_json_records(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "casualty_totals")
    assert main(["casualty_totals", sf0001, out]) == 0
    records = [json.loads(r[0]) for r in spark.read.text(out).collect()]
    assert sorted(r["category"] for r in records) == ["dead", "injured", "missing"]
    assert all(set(r) == {"category", "count"} for r in records)
