"""Export plain Parquet and CSV directories that any engine can read by path.

An export is fully written to a staging directory next to the target, then its files are moved into
place as `part-000000` and so on. With `mode="overwrite"`, they replace the existing part files, and
any leftover parts are overwritten with zero-row files. Nothing at the target is deleted, and a
directory containing anything other than part files is rejected, so a mistyped path cannot destroy
unrelated data. If an export is interrupted while moving files, rerunning it completes the export.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.storage import Storage

WriteMode = Literal["error", "overwrite"]

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
_BATCH_COLUMN = "batch_id"


def parquet_options(row_group_rows: int | None) -> dict[str, int]:
    return {"parquet.block.row.count.limit": row_group_rows} if row_group_rows else {}


def write_parquet(
    df: DataFrame,
    path: str,
    row_group_rows: int | None = None,
    mode: WriteMode = "error",
    batch_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Write `df` to Parquet, preserving row order, and read back the full dataset at `path`.

    With `batch_ids`, the output is partitioned into `batch_id=<n>` directories, and only the listed
    batches and those present in `df` are overwritten.
    """
    _export(df, path, "parquet", parquet_options(row_group_rows), mode, batch_ids)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(
    df: DataFrame,
    path: str,
    mode: WriteMode = "error",
    batch_ids: Iterable[int] | None = None,
) -> None:
    """Write UTF-8 CSV with a CamelCase header. Nulls and empty strings become unquoted empty fields."""
    df = with_header_names(df)
    if batch_ids is not None:
        df = df.withColumnRenamed(_header_name(_BATCH_COLUMN), _BATCH_COLUMN)
    _export(df, path, "csv", _CSV_OPTIONS | {"emptyValue": ""}, mode, batch_ids)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read `write_csv` output, matching columns by position and failing on type mismatches.

    For exports partitioned by batch, `batch_id` must be last in `schema`. Values containing line
    breaks require `multiline`, which makes the files unsplittable.
    """
    schema_df = spark.createDataFrame([], schema)
    file_schema_df = with_header_names(schema_df).withColumnRenamed(
        _header_name(_BATCH_COLUMN), _BATCH_COLUMN
    )
    reader = spark.read.schema(file_schema_df.schema).options(**_CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", multiLine=multiline).toDF(
        *schema_df.columns
    )


def with_header_names(df: DataFrame) -> DataFrame:
    """Rename columns to match the CamelCase CSV headers, e.g. `site_name` to `SiteName`."""
    return df.toDF(*map(_header_name, df.columns))


def _header_name(name: str) -> str:
    return name.title().replace("_", "") if name.islower() else name


def _export(
    df: DataFrame,
    path: str,
    file_format: str,
    options: Mapping[str, object],
    mode: WriteMode,
    batch_ids: Iterable[int] | None,
) -> None:
    if mode not in ("error", "overwrite"):
        raise ValueError(f"The mode must be 'error' or 'overwrite', not {mode!r}.")
    storage = Storage(df.sparkSession)
    partition_columns = [] if batch_ids is None else [_BATCH_COLUMN]
    if mode == "error" and storage.exists(path):
        raise FileExistsError(f"{path} already exists.")

    def list_validated_entries(directory: str, pattern: str) -> list[str]:
        names = storage.names_in(directory)
        if unexpected_names := [
            name for name in names if not re.fullmatch(pattern, name)
        ]:
            raise FileExistsError(
                f"{directory} is not an earlier export: it holds {unexpected_names[0]}."
            )
        return names

    part_pattern = rf"part-\d{{6}}\.{file_format}"
    existing_entries = list_validated_entries(
        path, rf"{_BATCH_COLUMN}=-?\d+" if partition_columns else part_pattern
    )
    with storage.temporary_folder(
        storage.parent_of(path), prefix=".export-"
    ) as staging_dir:
        df.write.save(
            f"{staging_dir}/rows", file_format, partitionBy=partition_columns, **options
        )
        requested_dirs = {
            f"{_BATCH_COLUMN}={batch_id}" for batch_id in batch_ids or ()
        }.intersection(existing_entries)
        output_dirs = (
            requested_dirs.union(storage.names_in(f"{staging_dir}/rows"))
            if partition_columns
            else {"."}
        )
        existing_parts, empty_part_bytes = {
            name: list_validated_entries(f"{path}/{name}", part_pattern)
            for name in output_dirs
        }, None

        storage.make_folder(path)
        for name in output_dirs:
            source_dir, target_dir = f"{staging_dir}/rows/{name}", storage.make_folder(
                f"{path}/{name}"
            )
            staged_files = sorted(
                storage.names_in(source_dir), key=lambda file: (len(file), file)
            )
            new_parts = {
                f"part-{index:06d}.{file_format}": file
                for index, file in enumerate(staged_files)
            }
            for part_name, file in new_parts.items():
                storage.rename(
                    f"{source_dir}/{file}", f"{target_dir}/{part_name}", overwrite=True
                )
            for stale_part in set(existing_parts[name]).difference(new_parts):
                if empty_part_bytes is None:
                    df.drop(*partition_columns).limit(0).write.save(
                        f"{staging_dir}/empty", file_format, **options
                    )
                    (file,) = storage.names_in(f"{staging_dir}/empty")
                    empty_part_bytes = storage.read_bytes(f"{staging_dir}/empty/{file}")
                storage.publish_bytes(
                    f"{target_dir}/{stale_part}", empty_part_bytes, overwrite=True
                )
