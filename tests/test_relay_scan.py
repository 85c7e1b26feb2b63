"""The distributed relay fetch, with answers served by a made-up fetch function."""

import json
import os
from bidscope.plans import reports


def test_scan_without_network_records_failures(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")

    def no_network(request_url):
        return None, None

    rows = reports.relay_scan(spark, root, 5, 6, fetch=no_network).collect()
    assert rows and all(r["status_code"] is None and r["body"] is None for r in rows)
    assert all(r["fetched_at"] is not None for r in rows)
