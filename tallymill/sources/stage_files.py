"""Read and write the intermediate CSV or Parquet files passed between pipeline stages."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill import schemas
from tallymill.functions.csv_records import nullify_tokens
from tallymill.functions.money import parse_money
from tallymill.sources.csv_tables import read_csv, write_csv
from tallymill.sources.line_numbers import block_order, with_file_block

POSITION_COLUMN = "_position"


class FileFormat(StrEnum):
    """CSV is human-readable and portable; Parquet is several times smaller and faster to read."""

    CSV = "csv"
    PARQUET = "parquet"

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite the folder ``path`` with ``df``."""
        if self is FileFormat.CSV:
            write_csv(df, path)
        else:
            df.write.parquet(path, mode="overwrite")

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        multi_line: bool = False,
    ) -> DataFrame:
        """Read the files at ``path`` using ``schema``, or their own columns if it is omitted."""
        if self is FileFormat.CSV:
            return read_csv(spark, path, schema, multi_line)
        return spark.read.load(path, "parquet", schema)


@dataclass(frozen=True)
class TextOptions:
    """Parsing options for files produced outside this library."""

    null_tokens: Sequence[str] = ()
    """Strings to treat as null."""
    multi_line: bool = False
    """Whether quoted CSV fields may contain line breaks, which makes the files non-splittable."""


def read_with_position(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: StructType,
    optional: Sequence[str] = (),
    text: TextOptions = TextOptions(),
) -> DataFrame:
    """Read files, conform them to ``schema`` by name and add ``POSITION_COLUMN`` as a sort key.

    All missing columns except ``optional`` ones are reported before any row is processed. The
    position comes from a sequence column or line key if present, and otherwise from the row order
    in the files, regardless of how they are split across tasks.
    """
    raw_df = file_format.read(spark, path, multi_line=text.multi_line)
    string_cols = {name for name, dtype in raw_df.dtypes if dtype == "string"}
    money_cols = [
        f.name for f in schema if f.dataType == schemas.MONEY and f.name in string_cols
    ]
    df = with_file_block(raw_df).withColumn(POSITION_COLUMN, _position(raw_df.columns))
    if tokens := text.null_tokens:
        df = df.withColumns(nullify_tokens(string_cols & set(schema.names), tokens))
    typed_df = df.withColumns({name: parse_money(F.col(name)) for name in money_cols})
    return schemas.conform(
        typed_df, schemas.layout(schema, [df.schema[POSITION_COLUMN]]), optional
    )


def _position(columns: list[str]) -> Column:
    for sequence_col in ("stage_seq", "ingest_seq"):
        if sequence_col in columns:
            return F.col(sequence_col).cast("long")
    if set(schemas.LINE_KEY.names) <= set(columns):
        return F.struct(*(F.col(f.name).cast(f.dataType) for f in schemas.LINE_KEY))
    return F.struct(block_order(), F.monotonically_increasing_id())
