"""Read a directory of delivered CSV files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import aggregate, select
from scoremill.operators.lookup import LookupTable
from scoremill.sources.scratch import stage_as_parquet

_FILE_SPLIT_KEYS = ["file_name", "piece_start"]


def read_lines(
    spark: SparkSession, input_dir: str, first_line_id: int = 0
) -> DataFrame:
    """Read all lines with a per-file ``line_no`` and a global ``line_id`` ordered by file name.

    Spark reads a large file in splits. Lines are numbered within their split and offset by the
    line count of the preceding splits, which avoids shuffling the lines. The only sorted table has
    one row per split, like the split list Spark uses to plan the scan. Lines end with LF or CRLF;
    a lone CR is treated as field content.
    """
    raw_df = spark.read.text(input_dir, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS piece_start",
        "monotonically_increasing_id() AS serial",
        r"left(value, length(value) - int(endswith(value, '\r'))) AS line_text",
    )
    lines_df = stage_as_parquet(raw_df, "lines")
    splits_df = aggregate(
        lines_df.groupBy(_FILE_SPLIT_KEYS), size="count(*)", last="max(serial)"
    )
    offsets_df = select(
        splits_df,
        *_FILE_SPLIT_KEYS,
        in_folder="sum(size) OVER (ORDER BY file_name, piece_start) - last",
        in_file="sum(size) OVER (PARTITION BY file_name ORDER BY piece_start) - last",
    )
    return select(
        LookupTable(offsets_df, _FILE_SPLIT_KEYS).attach(lines_df, is_stored=True),
        line_id=f"{first_line_id}L + serial + in_folder - 1",
        file_name="file_name",
        line_no="int(serial + in_file)",
        line_text="line_text",
    )
