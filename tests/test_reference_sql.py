"""Each job against the DuckDB SQL that states its result, on two table sets."""

import pytest

from compare import diff, duck
from conftest import data_dir
from pricewright.config import CurationConfig
from pricewright.plans import dataset, sqlparts, text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_capped_balance_matches_sql(spark, tables_name):
    """With a small cap, crowded cheap slots are sampled; the draw is the same
    hashed key in both engines."""
    path = data_dir(tables_name)
    cfg = CurationConfig(max_per_slot=5, train_size=200, test_size=50)
    sql = f"WITH {sqlparts.balanced_ctes(cfg)} SELECT item_id, slot, split, position FROM split_items"
    split = dataset.split_items(spark, path, cfg=cfg).select("item_id", "slot", "split", "position")
    assert diff(split, duck(path), sql) == ""
