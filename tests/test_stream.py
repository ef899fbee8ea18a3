"""Streaming curation: stopping and restarting neither loses nor repeats rows."""

import os
import tempfile

from compare import diff, duck
from pricewright.streaming.curate_stream import curate_stream, exact_glob


def test_exact_glob():
    assert exact_glob("/d/product_meta.parquet") == "/d/product_meta.parque[t]"
    assert exact_glob("/d/incoming/") == "/d/incomin[g]"
    assert exact_glob("/d/*.parquet") == "/d/*.parquet"
