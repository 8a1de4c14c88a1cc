"""Landing zones the loader reads from: an inventory table pair or a real folder.

Both offer the same two calls:

* ``listing()`` — the visible files (FileName, FullFilePath, CreateDate,
  LastModifiedDateTime), computed once per zone object;
* ``records(files, numbered)`` — records of the files in a DataFrame with their FullFilePath
  (FullFilePath, [RecordNo], [Place], Text, Fields), see :mod:`landfall.sources.records`.

Lists of files stay in Spark.  They are small next to the lines, so the joins with them are broadcast joins as long as
``spark.sql.autoBroadcastJoinThreshold`` allows for their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.content import inferred_file_schema
from landfall.session import checkpoint_root, scratch_folder
from landfall.sources import landing, records


class TableZone:
    """A landing zone kept as an inventory table and a lines table."""

    def __init__(self, spark: SparkSession, inventory: DataFrame, lines: DataFrame):
        self.spark = spark
        self.inventory = inventory
        self.lines = lines
        self._listing = None

    def listing(self) -> DataFrame:
        if self._listing is None:
            self._listing = landing.visible_files(self.inventory, self.lines).select(
                "FileName", "FullFilePath", "CreateDate", "LastModifiedDateTime")
        return self._listing

    def line_table(self, files: DataFrame | None = None) -> DataFrame:
        """Lines of the given files (all files when ``files`` is None)."""
        wanted = self.inventory if files is None else self.inventory.join(files, "FullFilePath", "left_semi")
        return landing.lines_with_paths(wanted, self.lines)

    def records(self, files: DataFrame, numbered: bool = False, placed: bool = False) -> DataFrame:
        return records.records_from_lines(self.line_table(files), numbered=numbered, placed=placed)


class FolderZone:
    """A landing zone that is a real folder tree, listed with Spark's file index."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._listing = None

    def listing(self) -> DataFrame:
        """List the root once; later calls reuse that listing.

        The listing is checkpointed (written under the session's checkpoint folder), so
        files that land while the run goes on do not change what it sees, and its rows
        never pass through the Python process.
        """
        if self._listing is None:
            checkpoint_root(self.spark)
            self._listing = landing.list_landing(self.spark, self.root).checkpoint(eager=True)
        return self._listing

    def records(self, files: DataFrame, numbered: bool = False, placed: bool = False) -> DataFrame:
        return records.records_from_files(self.spark, self.root, files, numbered=numbered, placed=placed)


class StagedZone:
    """A zone whose records of a set of files are parsed (and numbered) once, then reused.

    Several entities often read the same files (one file name feeding several targets),
    and numbering records costs a shuffle.  The records of all the given files are
    written once under ``folder`` (a shared scratch folder, which also cuts the lineage),
    partitioned by file name.  Entities match files by name, so reading one entity's files
    prunes the partitions of all other names.  The raw text is left out, since the fields hold it.
    """

    def __init__(self, spark: SparkSession, zone, files: DataFrame, folder: str, numbered: bool = False,
                 placed: bool = False):
        self.zone = zone
        # Zones need to know places only where they are asked for.
        asked = {"numbered": numbered} | ({"placed": True} if placed else {})
        found = zone.records(files, **asked).drop("Text").withColumn("_name", file_name("FullFilePath"))
        found.write.partitionBy("_name").option("compression", "zstd").parquet(folder)
        self.rows = spark.read.schema(found.schema).parquet(folder)

    def listing(self) -> DataFrame:
        return self.zone.listing()

    def records(self, files: DataFrame, numbered: bool = False, placed: bool = False) -> DataFrame:
        wanted = files.select("FullFilePath", file_name("FullFilePath").alias("_name"))
        found = self.rows.join(wanted, ["_name", "FullFilePath"], "left_semi").drop("_name")
        left_out = [column for column, asked in (("RecordNo", numbered), ("Place", placed)) if not asked]
        return found.drop(*left_out)


def file_name(path: str) -> Column:
    return F.substring_index(path, "/", -1)


def staged(spark: SparkSession, zone, files: DataFrame, numbered: bool = False, placed: bool = False) -> StagedZone:
    """The zone with these files' records staged; a staged zone is taken as it is."""
    if isinstance(zone, StagedZone):
        return zone
    return StagedZone(spark, zone, files, scratch_folder(spark, "records"), numbered, placed)


class InferringZone:
    """A zone whose fields are read with the types that their file's values suggest.

    A field position takes the narrowest type that all its values in one file fit; each value then becomes
    the text of its typed value, so ``00501`` in a column of whole numbers reads ``501``.  Mappings convert these texts
    as usual.  Types are inferred in one pass over the given files and kept under ``folder``.
    """

    def __init__(self, spark: SparkSession, zone, files: DataFrame, folder: str):
        self.zone = zone
        found = inferred_file_schema(zone.records(files)).groupBy("FullFilePath").agg(
            F.map_from_entries(F.collect_list(F.struct("Position", "InferredType"))).alias("_types"))
        found.write.mode("errorifexists").parquet(folder)
        self.types = spark.read.parquet(folder)

    def listing(self) -> DataFrame:
        return self.zone.listing()

    def records(self, files: DataFrame, numbered: bool = False, placed: bool = False) -> DataFrame:
        asked = {"numbered": numbered} | ({"placed": True} if placed else {})
        records = self.zone.records(files, **asked)

        def typed(value, position):
            kind = F.try_element_at("_types", position)
            as_text = F.when(kind.isin("int", "bigint"), value.try_cast("bigint").cast("string"))
            # A reader that infers types takes numbers with a fraction for doubles.
            as_text = as_text.when(kind.isin("decimal", "double"), value.try_cast("double").cast("string"))
            for name in ("boolean", "date", "timestamp_ntz"):
                as_text = as_text.when(kind == name.removesuffix("_ntz"), value.try_cast(name).cast("string"))
            return as_text.otherwise(value)

        return records.join(self.types, "FullFilePath", "left").withColumn(
            "Fields", F.transform("Fields", typed)).select(records.columns)
