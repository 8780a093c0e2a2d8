"""Write job output to a caller-specified folder or file.

Output is first written in full to a hidden staging folder, so a failed run leaves the previous output intact. Reruns
delete nothing: previous files are archived in a ``_replaced`` folder, which Spark and other readers skip because of
its leading underscore.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from sproutcast.runtime import files

ARCHIVE_DIR = "_replaced"
_STAGING_PREFIX = "_unfinished-"


def _build_archive_path(folder: str) -> str:
    return f"{folder}/{ARCHIVE_DIR}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def write_folder(rows: DataFrame, folder: str, kind: str, **options) -> None:
    """Write files in the format ``kind`` to ``folder``, which may contain only previous output of the same format."""
    spark = rows.sparkSession
    output_glob = f"{{_SUCCESS,part-*.{kind}}}"
    existing_paths = files.glob_paths(spark, f"{folder}/{output_glob}")
    n_hidden = files.count_glob_matches(
        spark, f"{folder}/{{{ARCHIVE_DIR},{_STAGING_PREFIX}*}}"
    )
    if files.count_glob_matches(spark, f"{folder}/*") > len(existing_paths) + n_hidden:
        raise FileExistsError(f"{folder} holds something other than an earlier result")
    with files.temporary_folder(
        spark, f"{folder}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    ) as staging_dir:
        rows.write.save(staging_dir, kind, "append", **options)
        # _SUCCESS sorts first. It is moved out first and moved in last, so a partially replaced folder never has one.
        if existing_paths:
            files.move_into(spark, existing_paths, _build_archive_path(folder))
        files.move_into(
            spark,
            reversed(files.glob_paths(spark, f"{staging_dir}/{output_glob}")),
            folder,
        )


def write_file(rows: DataFrame, path: str, kind: str, **options) -> None:
    """Write a single-partition DataFrame as one file at exactly ``path``, replacing any existing file."""
    spark = rows.sparkSession
    folder = path.rpartition("/")[0] if "/" in path else "."
    if files.is_folder(spark, path):
        raise FileExistsError(f"{path} is a folder")
    with files.temporary_folder(
        spark, f"{folder}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    ) as staging_dir:
        rows.write.save(staging_dir, kind, "append", **options)
        (part_file,) = files.glob_paths(spark, f"{staging_dir}/part-*")
        if files.exists(spark, path):
            files.move_into(spark, [path], _build_archive_path(folder))
        files.rename(spark, part_file, path)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame that reads the written files."""
    write_folder(rows, folder, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
