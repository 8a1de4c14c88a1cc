"""Cases that loads and analyses once got wrong, on rows made up here."""

from pyspark.sql import functions as F

from landfall.functions.csvtext import split_fields
from landfall.functions.convert import mapping_from_plan_columns
from landfall.operators import learn, load, targets
from landfall.operators.store import FolderStore
from landfall.sources.landing import list_landing


def test_quoted_fields_keep_every_line_separator(spark):
    lines = ['"a"b c,d', '"a"\r', 'x,"b\u0085"\r']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line")).alias("f")).collect()
    assert [r["f"] for r in rows] == [["ab c", "d"], ["a\r"], ["x", "b\u0085\r"]]


def test_files_in_hidden_folders_stay_hidden(spark, tmp_path):
    for folder in ("_load=1", "load=1", ".x"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "A.csv").write_text("1\n")
    assert [r["FullFilePath"] for r in list_landing(spark, str(tmp_path)).collect()] == ["/load=1/A.csv"]


def test_components_of_more_than_a_hundred_links(spark):
    links = spark.range(130).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("id"), F.col("id").alias("key"))
    found = targets.connected_components(spark, links.select("id"), links.select("key", "id"))
    assert {r["label"] for r in found.collect()} == {0}


def test_profile_holds_very_large_floats(spark):
    values = targets.unpivot(spark.createDataFrame([(1e40, 9), (2.0, 10)], "x double, y int"), "s", "t")
    rows = {r["DestinationColumn"]: (r["MinValue"], r["MaxValue"]) for r in targets.column_profile(values).collect()}
    assert rows == {"x": ("2.0", "1.0E40"), "y": ("9", "10")}


def test_layouts_that_differ_after_many_fields(spark):
    kinds = {"a": "5", "b": "word"}
    rows = [(f"/{k}{i}", ["x"] * 14 + [v]) for k, v in kinds.items() for i in range(3)]
    profiles = learn.file_profiles(spark.createDataFrame([*rows, ("/new", ["x"] * 14 + ["other"])], "FullFilePath string, Fields array<string>"))
    labels = spark.createDataFrame([(p, p[1]) for p, _ in rows], "FullFilePath string, Label string")
    found = {r["FullFilePath"]: r["Predicted"] for r in learn.classify_layouts(profiles, labels).collect()}
    assert found["/new"] == "b" and found["/a0"] == "a"


def test_profiles_with_one_very_wide_record(spark):
    # Made up: a broken line with thousands of commas among records of two fields.
    rows = [(f"/{kind}{i}", [value, "x"]) for kind, value in (("a", "5"), ("b", "word")) for i in range(3) for _ in range(4)]
    wide = [("/a0", ["5"] * 5000)]
    profiles = learn.file_profiles(spark.createDataFrame(rows + wide, "FullFilePath string, Fields array<string>"))
    labels = spark.createDataFrame([(f"/{k}{i}", k) for k in "ab" for i in (1, 2)], "FullFilePath string, Label string")
    found = {r["FullFilePath"]: (r["Predicted"], r["Confidence"]) for r in learn.classify_layouts(profiles, labels).collect()}
    assert {path: label for path, (label, _) in found.items()} == {path: path[1] for path, _ in rows}
    assert found["/a1"][1] == 1.0


def test_store_reads_columns_of_later_segments(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.append(spark.createDataFrame([(1,)], "a int"), "s", "t")
    store.append(spark.createDataFrame([(2, 3)], "a int, b int"), "s", "t")
    assert sorted((r["a"], r["b"]) for r in store.read("s", "t").collect()) == [(1, None), (2, 3)]


class FailingStore(FolderStore):
    def replace(self, df, schema, table, by=()):
        raise OSError("disk full")


class OneFileZone:
    """A landing zone whose files hold two records each."""

    def __init__(self, spark):
        self.spark = spark

    def records(self, files, numbered=False):
        return files.withColumn("Fields", F.explode(F.array(F.array(F.lit("1")), F.array(F.lit("2")))))


def test_no_file_counts_as_loaded_when_the_refresh_fails(spark, tmp_path):
    column = {"DestinationColumn": "a", "SourceColumn": "_c0", "DestinationDataType": "int"}
    entities = [load.Entity(i, f"{i}.csv", "s", "t", i == 2, i, mapping_from_plan_columns([column])) for i in (1, 2)]
    matches = load.Matches(spark.createDataFrame([(1, "/1.csv"), (2, "/2.csv")], "Id int, FullFilePath string"))
    result = load.run_load(spark, OneFileZone(spark), entities, matches, FailingStore(spark, str(tmp_path)))
    assert {r["Status"] for r in result.audit.collect()} == {"Failed"}
    assert result.survivors == {("s", "t"): []} and isinstance(result.errors[("s", "t")], OSError)
