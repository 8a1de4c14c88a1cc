"""The versioned target store: refreshes, appends, idempotent named appends, committed reads."""

from landfall.operators.store import FolderStore
from landfall.session import hadoop_fs, scratch_folder


def test_refresh_append_and_replay(spark):
    store = FolderStore(spark, scratch_folder(spark, "store-test"))
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(3, "z")], "k int, v string")
    assert store.replace(a, "dw", "T") == 2
    assert store.append(b, "dw", "T", segment="batch-1") == 1
    assert store.append(b, "dw", "T", segment="batch-1") == 1
    assert store.row_count("dw", "T") == 3
    assert store.replace(b, "dw", "T") == 1
    assert sorted(tuple(r) for r in store.read("dw", "T").collect()) == [(3, "z")]


def test_uncommitted_segment_is_not_read(spark):
    store = FolderStore(spark, scratch_folder(spark, "store-test"))
    store.replace(spark.createDataFrame([(1,)], "k int"), "dw", "U")
    version = store.current("dw", "U")
    # A folder of rows whose write never committed (no success marker).
    spark.createDataFrame([(9,)], "k int").write.parquet(f"{version}/seg=broken")
    fs, path = hadoop_fs(spark, f"{version}/seg=broken/_SUCCESS")
    fs.delete(path, False)
    assert sorted(r.k for r in store.read("dw", "U").collect()) == [1]
