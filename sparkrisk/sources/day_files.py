"""The landing directory for daily text files and the output directory for their cleaned Parquet data.

A daily file is either a single file, ``2024-03-05.txt``, or a directory of part files, ``file_name=2024-03-05.txt/``.
Clusters use the second form to deliver a file that is too large for a single writer.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparkrisk.files import FileSystem, check_safe_to_overwrite, escape_glob
from sparkrisk.frames import create_local_dataframe
from sparkrisk.operators.rows import with_columns_no_pushdown
from sparkrisk.schemas import TRANSACTION_FIELDS, to_ddl
from sparkrisk.session import bytes_per_batch, configure

SUFFIX = ".txt"

_PARTITION_PREFIX = "file_name="
_OUTPUT_SCHEMA = f"file_name string, {to_ddl(TRANSACTION_FIELDS)}"


@dataclass(frozen=True)
class LandingFolder:
    """The landing directory for daily files. Without a ``line_separator``, lines may end in LF, CRLF or CR."""

    spark: SparkSession
    path: str
    line_separator: str | None = None

    @classmethod
    def restore(cls, lines: DataFrame, path: str) -> LandingFolder:
        """Restore archived lines (``file_name``, ``line_id``, ``line_text``) to a landing directory, unchanged."""
        sorted_df = lines.where("file_name != ''").sortWithinPartitions(
            "file_name", "line_id"
        )
        # Readers treat U+FEFF at the start of a part file as a byte order mark. Prepend a blank line to preserve it.
        line_col = F.expr(
            "if(startswith(line_text, '\ufeff'), '\n' || line_text, line_text)"
        )
        sorted_df.select("file_name", line_col).write.mode("append").partitionBy(
            "file_name"
        ).text(path)
        return cls(lines.sparkSession, path, line_separator="\n")

    def names(self) -> list[str]:
        """Return the sorted daily file names, ignoring entries that don't end in ``.txt``."""
        return sorted(self._locations())

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the named files (default: all) in a single scan as ``file_name``, ``line_id``, ``line_text``.

        ``line_id`` is a struct, not a line number. It increases within each file, which is enough to order lines.
        """
        paths_by_name = self._locations()
        names = paths_by_name if names is None else names
        if missing := sorted(set(names) - set(paths_by_name)):
            raise FileNotFoundError(f"No such day files in {self.path}: {missing}")
        self.check_readable(names)
        paths = [escape_glob(paths_by_name[name]) for name in sorted(set(names))]
        text_df = configure(self.spark).read.options(**self._options()).text(paths)
        line_id_expr = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id() AS line)"
        return _with_file_name(
            text_df, f"{line_id_expr} AS line_id", "value AS line_text"
        )

    def watch(self) -> DataFrame:
        """Stream the daily files in size-limited micro-batches as ``file_name``, ``line_text``."""
        self.check_readable()
        options = {**self._options(), "maxBytesPerTrigger": bytes_per_batch(self.spark)}
        reader = configure(self.spark).readStream.options(**options)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        text_df = reader.option("maxFileAge", "36500d").text(self.path)
        return filter_day_files(_with_file_name(text_df, "value AS line_text"))

    def check_readable(self, names: Collection[str] | None = None) -> None:
        """Raise if Spark would silently skip any of the named files (default: all) as hidden, such as ``_a.txt``."""
        paths_by_name = self._locations()
        names = paths_by_name if names is None else names
        if hidden := sorted(
            name for name in names if _is_hidden(paths_by_name[name].rpartition("/")[2])
        ):
            raise ValueError(
                f"Spark skips files whose names start with '_' or '.'; rename {hidden} in {self.path}"
            )

    def _options(self) -> dict[str, str]:
        return {
            "recursiveFileLookup": "true",
            **({"lineSep": self.line_separator} if self.line_separator else {}),
        }

    def _locations(self) -> dict[str, str]:
        entries = FileSystem(self.spark, self.path).names_in(self.path)
        return {
            (
                unquote(entry.removeprefix(_PARTITION_PREFIX))
                if entry.startswith(_PARTITION_PREFIX)
                else entry
            ): f"{self.path}/{entry}"
            for entry in entries
            if entry.endswith(SUFFIX)
        }


@dataclass(frozen=True)
class OutputFolder:
    """A directory with one Parquet output per daily file: ``2024-03-05.txt`` becomes ``2024-03-05.parquet``."""

    spark: SparkSession
    path: str

    def lacking(self, names: Collection[str]) -> list[str]:
        """Return the names with no output data files. An interrupted write may leave a directory without data."""
        fs = FileSystem(self.spark, self.path)
        return [
            name
            for name in names
            if all(map(_is_hidden, fs.names_in(self.location(name))))
        ]

    def location(self, name: str) -> str:
        """Return the output path for a daily file."""
        return f"{self.path}/{_output_name(name)}"

    def write(self, transactions: DataFrame, names: Collection[str]) -> None:
        """Write or overwrite the output for each named file. A file with no rows gets an empty output.

        A single job writes to a hidden staging directory, then each output is renamed into place, so an interrupted
        run never leaves a partial output. Replaced outputs are kept under ``_replaced`` until their owner expires them.
        """
        if not names:
            return
        fs = FileSystem(self.spark, self.path)
        for name in names:
            check_safe_to_overwrite(self.spark, self.location(name))
        staging_dir = fs.make_temporary_folder(self.path, "_staging")
        output_df = transactions.select("file_name", *TRANSACTION_FIELDS)
        output_df.withColumn("output", col("file_name")).write.mode(
            "append"
        ).partitionBy("output").parquet(staging_dir)
        staged_paths = {
            unquote(entry.removeprefix("output=")): f"{staging_dir}/{entry}"
            for entry in fs.names_in(staging_dir)
        }

        backup_dir = (
            f"{self.path}/_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        )
        for index, name in enumerate(sorted(set(names))):
            if name not in staged_paths:
                staged_paths[name] = f"{staging_dir}/empty-{index}"
                self._read([]).write.parquet(staged_paths[name])
            if fs.exists(self.location(name)):
                fs.make_folder(backup_dir)
                fs.rename(self.location(name), f"{backup_dir}/{_output_name(name)}")
            fs.rename(staged_paths[name], self.location(name))

    def read(self, names: Collection[str]) -> DataFrame:
        """Read the outputs of the named files, returning ``file_name`` and the transaction fields."""
        return self._read([self.location(name) for name in sorted(set(names))])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], _OUTPUT_SCHEMA)
        return self.spark.read.schema(_OUTPUT_SCHEMA).parquet(*paths)


def filter_day_files(lines: DataFrame) -> DataFrame:
    """Keep the lines whose ``file_name`` has the daily file suffix."""
    return lines.where(col("file_name").endswith(SUFFIX))


def _output_name(name: str) -> str:
    """Return the Parquet output name, percent-encoding hidden-file prefixes and special path characters."""
    unsafe_pattern = r"^[_.]|[\x00-\x1f%/:\\*?\[\]{}]"
    return re.sub(
        unsafe_pattern,
        lambda match: f"%{ord(match[0]):02X}",
        f"{name.removesuffix(SUFFIX)}.parquet",
    )


def _is_hidden(entry: str) -> bool:
    return entry.startswith(("_", "."))


def _with_file_name(text_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``file_name`` and the given columns from a text file scan.

    Partition directory names are decoded twice: Spark encodes them on write and again when reporting paths as URIs.
    """
    parent_expr = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    with_path_df = text_df.selectExpr(
        *columns, "_metadata.file_name AS _own", f"{parent_expr} AS _parent"
    )
    partition_value_expr = _percent_decoded(
        f"substr(_parent, {len(_PARTITION_PREFIX) + 1})", times=2
    )
    file_name_expr = f"if(startswith(_parent, '{_PARTITION_PREFIX}'), {partition_value_expr}, {_percent_decoded('_own', times=1)})"
    return with_columns_no_pushdown(with_path_df, {"file_name": file_name_expr}).select(
        "file_name", *with_path_df.columns[: len(columns)]
    )


def _percent_decoded(expr: str, times: int) -> str:
    decoded_expr = expr
    for _ in range(times):
        decoded_expr = f"url_decode(replace({decoded_expr}, '+', '%2B'))"
    return f"if(contains({expr}, '%'), {decoded_expr}, {expr})"
