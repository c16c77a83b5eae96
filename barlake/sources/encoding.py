"""Parquet encoding and compression settings for bars."""

from pyspark.sql import DataFrame, DataFrameWriter


def compressed_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for time-sorted bars, using zstd unless the session sets a codec.

    Timestamps and row positions increase at regular steps, which suits the delta encoding of v2
    pages. Adjacent prices are similar, so with large pages compression beats dictionary encoding.
    """
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    options = {
        "compression": df.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        ),
        "parquet.compression.codec.zstd.level": "6",
        "parquet.writer.version": "v2",
        "parquet.page.row.count.limit": str(2**17),
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{name}": "true" for name in string_columns},
    }
    return df.write.options(**options)
