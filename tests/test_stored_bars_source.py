"""Strategy inputs read from the stored bars table equal those built from the raw feed."""

import contextlib
import io
import os
import tempfile

from tickwise.plans.datasets import Folder
from tickwise.sources import bars as src
from tickwise.sources import feeds


def test_features_from_the_stored_table(spark, data_root):
    path = os.path.join(tempfile.mkdtemp(prefix="bars-table-", dir="/tmp"), "bars")
    src.add_bars(src.latest_fetch(feeds.bar_feed(spark, data_root), keep_fetch_id=True), path, "first")
    from_feed = Folder(spark, data_root)
    from_table = Folder(spark, data_root, bars_path=path)
    for name in ("pullback_features", "direction_features", "return_features"):
        a, b = getattr(from_feed, name)(), getattr(from_table, name)()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        from_table.lookback("v3").explain("formatted")
    assert any("PushedFilters" in line and "date" in line for line in out.getvalue().splitlines())
