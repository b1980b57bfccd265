"""Reading transfer tables with their stored schema, checked and cast.

Spark takes the schema from the Parquet footers.  Forcing a schema would
silently fill a missing column with nulls, so the stored schema is read as it
is, every required column is checked by name and type, and only then cast to
the working types.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferlens import schema as S


class TransferSchemaError(ValueError):
    """A transfer table lacks a required column or stores one with another type."""


def schema_problems(stored: T.StructType) -> list[str]:
    """Every way ``stored`` differs from the working transfer schema (empty when it fits)."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in S.TRANSFER_SCHEMA.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
            continue
        accepted = S.ACCEPTED_STORED_TYPES.get(field.name, (field.dataType,))
        stored_type = fields[field.name]
        if isinstance(stored_type, T.ArrayType) and isinstance(field.dataType, T.ArrayType):
            ok = stored_type.elementType == field.dataType.elementType
        else:
            ok = stored_type in accepted
        if not ok:
            problems.append(
                f"column {field.name} has type {stored_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return problems


def stored_schemas(spark: SparkSession, paths: Iterable[str]) -> dict[str, T.StructType | str]:
    """Each Parquet file's own schema, or why it can't be read.

    Spark reads the footers, so every file system of the session will do; no
    row is read.
    """

    def read(path: str) -> T.StructType | str:
        try:
            return spark.read.parquet(path).schema
        except Exception as exc:  # a bad file must not hide the others
            return f"unreadable: {str(exc).splitlines()[0]}"

    paths = list(paths)
    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(zip(paths, pool.map(read, paths), strict=True))


def describe_problems(found: dict[str, T.StructType | str]) -> dict[str, str | None]:
    """Each stored schema's differences from the working schema as text, or None when it fits."""
    return {path: stored if isinstance(stored, str) else "; ".join(schema_problems(stored)) or None for path, stored in found.items()}


def file_schema_problems(spark: SparkSession, paths: Iterable[str]) -> dict[str, str | None]:
    """Each file's differences from the working schema as text, or None when it fits."""
    return describe_problems(stored_schemas(spark, paths))


def check_files(spark: SparkSession, paths: Iterable[str]) -> dict[str, T.StructType | str]:
    """Return the files' schemas; fail, naming every offending file, if any file lacks or mistypes a column."""
    found = stored_schemas(spark, paths)
    bad = {path: problem for path, problem in describe_problems(found).items() if problem}
    if bad:
        raise TransferSchemaError("; ".join(f"{path}: {problem}" for path, problem in sorted(bad.items())))
    return found


def check_transfer_schema(df: DataFrame, source: str = "transfer table") -> None:
    """Raise :class:`TransferSchemaError` naming every problem of ``df``'s schema."""
    problems = schema_problems(df.schema)
    if problems:
        raise TransferSchemaError(f"{source}: " + "; ".join(problems))


def cast_to_working_types(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Select the 21 transfer columns in order, cast to the working types, plus ``keep``."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.TRANSFER_SCHEMA.fields]
    return df.select(*cols, *[F.col(k) for k in keep])


def with_table_order(df: DataFrame) -> DataFrame:
    """Add the hidden order columns (source file, row position in that file).

    Must be applied to a DataFrame straight from a file scan, where Spark's
    ``_metadata`` column is available.
    """
    return df.withColumns(
        {
            S.ORDER_FILE: F.col("_metadata.file_path"),
            S.ORDER_ROW: F.col("_metadata.row_index"),
        }
    )


def read_transfers(spark: SparkSession, path: str | list[str], with_order: bool = False) -> DataFrame:
    """Read transfer Parquet data at ``path``, check its columns and cast them.

    With ``with_order`` the result keeps two hidden columns giving table
    order (file, then position), which reports that take "the first row" use.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.parquet(*paths)
    check_transfer_schema(raw, ", ".join(paths))
    if len(files := raw.inputFiles()) > 1:
        check_files(spark, files)
    if with_order:
        raw = with_table_order(raw)
        return cast_to_working_types(raw, keep=S.ORDER_COLUMNS)
    return cast_to_working_types(raw)
