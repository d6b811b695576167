"""Clean copies hold every other row once, with links that all lead somewhere."""

import pytest

from oracle import assert_same
from ridelens.plans.clean_tables import LINKS, LOAD_CLEAN_TABLES_SQL, load_clean_tables
from ridelens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_of_clean_tables(spark, data_root, tmp_path, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    quarantined = load_clean_tables(t, str(tmp_path))
    assert assert_same(quarantined, LOAD_CLEAN_TABLES_SQL, t.root) > 0
    clean = Tables(spark, str(tmp_path / "clean"))
    for name, links in LINKS.items():
        rows, bad = getattr(clean, name), quarantined.where(f"source_table = '{name}'")
        assert rows.count() + bad.count() == getattr(t, name).distinct().count()
        for column, table, key in links:
            parents = getattr(clean, table).selectExpr(f"{key} as {column}")
            assert rows.join(parents, column, "left_anti").isEmpty()
