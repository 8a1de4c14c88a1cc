"""Records staged once and reused give exactly the cells computed straight from the lines."""

import os

from landfall.jobs import loads


def test_staged_cells_equal_direct_cells(spark, data_root):
    run = loads.table_run(spark, os.path.join(data_root, "odd"))
    ents, matched = loads.selection(run, loads.lake_active(run))
    direct = loads.cells(run, ents, matched).select(*loads.CELL_COLUMNS)
    staged = loads.cells(run.staged(ents, matched), ents, matched).select(*loads.CELL_COLUMNS)
    assert direct.exceptAll(staged).count() == 0
    assert staged.exceptAll(direct).count() == 0
