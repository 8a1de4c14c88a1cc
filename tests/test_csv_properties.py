"""Random lines built from quotes, commas, spaces and letters split like the plain parser."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions.csvtext import split_fields
from tests.test_csv_parsing import parse_line

LINES = st.lists(
    st.text(alphabet='",ab é', min_size=0, max_size=30), min_size=1, max_size=40
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(LINES)
def test_random_lines_split_like_plain_parser(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "l string")
    got = [r[0] for r in df.select(split_fields(F.col("l"))).collect()]
    assert got == [parse_line(line) for line in lines]
