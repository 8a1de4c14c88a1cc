"""Records of landed CSV files: numbered, split into text fields.

A record is a physical line of a file that is not empty or blank; a newline always ends
a line, even inside quotes.  Records are numbered from 1 in file order (RecordNo) and
split into ARRAY<STRING> fields by :func:`landfall.functions.csvtext.split_fields`.  No
type is ever inferred: every field stays text until a mapping converts it.

Numbering is a rank within a file, and one file may hold a large share of all lines, so
it is never done with one window per file.  Lines are cut into bounded buckets (a range
of line numbers, or one input split of a file); each bucket is ranked on its own, and
bucket offsets come from per-bucket counts, which are tiny next to the data.  Where only the
order of records matters, their Place in the file gives it, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.csvtext import is_blank, split_fields
from landfall.sources.landing import path_from_uri, root_path_of

# Lines per numbering bucket for line tables: bounds the rows one window group sorts.
LINE_BUCKET_BITS = 18


def number_within_files(
    df: DataFrame, file_col: str, bucket: Column, order: list[Column], out: str = "RecordNo"
) -> DataFrame:
    """Add ``out``: 1-based position of each row within its file, by ``bucket`` then ``order``.

    ``bucket`` must grow with file position and hold a bounded number of rows.
    """
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(file_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        file_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy(file_col, "_bucket").orderBy(*order)
    ranked = staged.withColumn("_rn", F.row_number().over(within))
    return (
        ranked.join(offsets, [file_col, "_bucket"])
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_off", "_rn")
    )


def physical_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line of a line table: FullFilePath, LineNo, Part, Text.

    A stored line holding newlines is several physical lines of the file.
    """
    return lines.select(
        "FullFilePath", "LineNo",
        F.posexplode(F.split(F.col("Line"), "\n", -1)).alias("Part", "Text"),
    )


def records_from_lines(lines: DataFrame, numbered: bool = True, placed: bool = False) -> DataFrame:
    """Records of files given as a line table (FullFilePath, LineNo, Line).

    Returns FullFilePath, [RecordNo], [Place], Text (the raw record) and Fields.
    """
    recs = physical_lines(lines).where(~is_blank(F.col("Text")))
    if placed:
        recs = recs.withColumn("Place", F.struct("LineNo", "Part"))
    if numbered:
        recs = number_within_files(
            recs, "FullFilePath",
            F.shiftright(F.col("LineNo"), LINE_BUCKET_BITS),
            [F.col("LineNo"), F.col("Part")],
        )
    cols = ["FullFilePath"] + (["RecordNo"] if numbered else []) + (["Place"] if placed else [])
    return recs.select(*cols, "Text", split_fields(F.col("Text")).alias("Fields"))


def read_text_lines(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Physical lines of the files under ``root`` whose root-relative paths ``files`` has, read with the text source.

    Only files of the same names are opened.  There are few names, one per load rule, so they are
    given to the source; the paths are joined.  Returns FullFilePath, Text, and the split start and a
    per-task row id, which together give file order without any shuffle of the data.
    """
    names = files.select(F.substring_index("FullFilePath", "/", -1)).distinct().collect()
    pattern = "{" + ",".join(_escape_glob(r[0]) for r in names) + "}"
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root)
    return raw.select(
        path_from_uri(F.col("_metadata.file_path"), root_path_of(spark, root)).alias("FullFilePath"),
        F.col("value").alias("Text"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    ).join(files, "FullFilePath", "left_semi")


def records_from_files(
    spark: SparkSession, root: str, files: DataFrame, numbered: bool = True, placed: bool = False
) -> DataFrame:
    """Records of real files under ``root`` (FullFilePath, [RecordNo], [Place], Text, Fields).

    Each input split of a file is one numbering bucket: its rows are read in order by
    one task, so the per-task row id orders them and split offsets place them.
    """
    lines = read_text_lines(spark, root, files).where(~is_blank(F.col("Text")))
    if placed:
        lines = lines.withColumn("Place", F.struct("_split", "_row"))
    if numbered:
        lines = number_within_files(lines, "FullFilePath", F.col("_split"), [F.col("_row")])
    cols = ["FullFilePath"] + (["RecordNo"] if numbered else []) + (["Place"] if placed else [])
    return lines.select(*cols, "Text", split_fields(F.col("Text")).alias("Fields"))


def _escape_glob(path: str) -> str:
    """Escape glob characters, so that a name stands for itself."""
    out = []
    for ch in path:
        if ch in "\\*?[]{},":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)
