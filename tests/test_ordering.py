"""Global row numbers and the export reader."""

from pyspark.sql import functions as F

from quarry.functions.ordering import sequence_number
from quarry.sources.positions import read_positions


def test_every_number_is_given_once(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("extra"))
    numbered = sequence_number(rows, ["key"], out="n").select("n", "key")
    low, high, distinct = numbered.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert (low, high, distinct) == (0, 199_999, 200_000)


def test_export_timestamps_with_short_offsets(spark, tmp_path):
    from quarry.sources.positions import BUS_POSITION_SCHEMA
    names = BUS_POSITION_SCHEMA.names
    rows = [",".join([stamp] + ["null"] * (len(names) - 1)) for stamp in
            ("2017-07-14 00:15:24+00", "2017-07-14 02:15:24+02:00")]
    (tmp_path / "export.csv").write_text("\n".join([",".join(names), *rows]))
    found = [r[0] for r in read_positions(spark, str(tmp_path)).select(F.unix_timestamp(names[0])).collect()]
    assert found == [1499991324, 1499991324]
