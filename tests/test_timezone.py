"""Keys, version ids and UTC days do not depend on the session time zone."""

from __future__ import annotations

import os

from quotemart.plans import catalog


def test_results_equal_under_another_session_time_zone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    names = ["build_dim_security", "late_history_files", "check_unique"]
    base = {n: sorted(map(repr, getattr(catalog, n)(spark, root).collect())) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for n in names:
            assert sorted(map(repr, getattr(catalog, n)(spark, root).collect())) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
