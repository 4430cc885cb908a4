"""The province file: lines of ``code <white space> name [ignored tokens]``.

Lines are trimmed and split on runs of ASCII white space; blank lines are
skipped; when a code appears on several lines the last line wins. A line with a
single token is malformed and fails the job, as a broken dimension would
otherwise silently turn valid events into unknown-province rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions.text import whitespace_tokens
from topupflow.schemas import PROVINCE_LINES_SCHEMA


def read_province_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the province file table ``(line_no, line)``."""
    return spark.read.schema(PROVINCE_LINES_SCHEMA).parquet(path)


def province_tokens(lines: DataFrame) -> DataFrame:
    """Non-blank lines as ``line_no, province_code, province``; fails on one-token lines."""
    tokens = whitespace_tokens(F.col("line"))
    checked = (
        lines.select("line_no", tokens.alias("tokens"))
        .where(F.size("tokens") > 0)
        .where(
            F.when(
                F.size("tokens") == 1,
                F.raise_error(
                    F.concat(
                        F.lit("province file line "),
                        F.col("line_no").cast("string"),
                        F.lit(" has a code but no name"),
                    )
                ),
            ).otherwise(F.lit(True))
        )
    )
    return checked.select(
        "line_no",
        F.get("tokens", 0).alias("province_code"),
        F.get("tokens", 1).alias("province"),
    )


def load_province_dim(lines: DataFrame) -> DataFrame:
    """One row per code: ``province_code, province`` from the code's last line."""
    return (
        province_tokens(lines)
        .groupBy("province_code")
        .agg(F.max_by("province", "line_no").alias("province"))
    )


def province_code_conflicts(lines: DataFrame) -> DataFrame:
    """Codes defined on two or more lines, with the winning name and the stale ones.

    ``stale_names`` lists the other lines' names in line order. The province
    file is a small, fixed-size dimension, so collecting a code's lines into
    one list is bounded by the file's length.
    """
    tokens = province_tokens(lines)
    grouped = tokens.groupBy("province_code").agg(
        F.count("*").alias("lines"),
        F.max_by("province", "line_no").alias("current_name"),
        F.max("line_no").alias("_last"),
        F.sort_array(F.collect_list(F.struct("line_no", "province"))).alias("_all"),
    )
    return grouped.where(F.col("lines") >= 2).select(
        "province_code",
        "lines",
        "current_name",
        F.transform(
            F.filter("_all", lambda x: x["line_no"] != F.col("_last")),
            lambda x: x["province"],
        ).alias("stale_names"),
    )
