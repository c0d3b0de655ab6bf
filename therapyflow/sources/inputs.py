"""Name-based access to all inputs, regardless of where they are stored."""

from collections.abc import Iterator
from copy import copy
from dataclasses import replace
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from therapyflow.concurrency import run_concurrently
from therapyflow.sources import fingerprints, schemas
from therapyflow.sources.csv_files import column_name, read_csv, read_header
from therapyflow.sources.csv_lines import SortedLines, sort_lines
from therapyflow.sources.files import Location

CODE_LISTS = {"NDC": "ndc_ref", "HCPCS": "hcpcs_ref", "ICD10": "icd_ref"}
CLAIM_FEEDS = ("medical_claims", "pharmacy_claims")
LOOKUP_INPUTS = [
    name for name in schemas.INPUTS if name not in (*CLAIM_FEEDS, "sales_long")
]
BATCH_PARTITION_PREFIX = "pt_batch_id="
# When quarantining malformed lines, a quote not closed within this many lines counts as unmatched.
MAX_RECORD_LINES = 50


def _optional_columns(name: str) -> set[str]:
    """Return the columns that may be missing from an input's CSV file."""
    column_names = schemas.INPUTS[name].names
    return set(column_names) - set(schemas.CODE_LIST_COLUMNS.get(name, column_names))


def _with_code_system(df: DataFrame, name: str) -> DataFrame:
    """Set a code list's `code_system` from its name. Other inputs are returned unchanged."""
    systems = {code_list: code_system for code_system, code_list in CODE_LISTS.items()}
    return df.withColumn("code_system", F.lit(systems[name])) if name in systems else df


class Inputs:
    """The claim feeds, sales extracts and manually maintained lookup tables of a study.

    Each input in `schemas.INPUTS` is loaded from the first source that provides it:

    1. `frames`, for example catalog tables: `{"medical_claims": spark.table("feeds.medical")}`;
    2. `<files_dir>/<name>.csv`, a CSV file or a folder of CSV files;
    3. `<tables_dir>/<name>.parquet`, a file or a folder, optionally with one
       `pt_batch_id=<batch>` partition per delivery batch.

    In Parquet, the three code lists are combined in `code_ref`, and the route and mechanism lookups
    are derived from `analogs` and `launches`. Wide CSV sales extracts are read from
    `<files_dir>/sales_wide/`. Set `batch` to pin a batch other than the latest.

    Lookup CSVs may contain multiline values. Sales extracts are large and read in parallel, so they
    may not, unless `multiline_sales` is enabled at the cost of that parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        files_dir: str | None = None,
        frames: dict[str, DataFrame] | None = None,
        batch: str | None = None,
        multiline_sales: bool = False,
    ) -> None:
        self.spark = spark
        self._tables = Location(spark, tables_dir)
        self._files = Location(spark, files_dir) if files_dir else None
        self._frames = dict(frames or {})
        self._opened: dict[str, DataFrame] = {}
        self._batch = batch
        self._multiline_sales = multiline_sales

    def using(self, batch: str | None = None, **frames: DataFrame) -> "Inputs":
        """Return a copy pinned to another batch, or with some inputs overridden."""
        updated = copy(self)
        updated._frames = self._frames | frames
        updated._batch = self._batch if batch is None else batch
        return updated

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if (
            f"{name}.csv" not in self._file_names
            and (derived_df := self._derive(name)) is not None
        ):
            return derived_df
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def get(self, name: str) -> DataFrame | None:
        """Return an optional input, or None if it is not supplied."""
        is_supplied = (
            name in self._frames
            or f"{name}.csv" in self._file_names
            or (self._tables / f"{name}.parquet").exists()
        )
        return self[name] if is_supplied else None

    @property
    def batch(self) -> str | None:
        """The current batch ID, which defaults to the latest batch with pharmacy claims.

        It is resolved on the driver so that filters on it can prune the files of other batches.
        """
        if self._batch is None:
            self._batch = next(self._newest_batches("pharmacy_claims"), None)
        return self._batch

    @property
    def previous_batch(self) -> str | None:
        """The ID of the batch before the current one, or None if there is none."""
        return next(
            (b for b in self._newest_batches("pharmacy_claims") if b < self.batch), None
        )

    def batches(self, feed: str = "pharmacy_claims") -> list[str]:
        """Return the batch IDs of a claim feed, oldest first."""
        return sorted(self._newest_batches(feed))

    def wide_extracts(self) -> list[DataFrame]:
        """Return the sales extracts with one column per quarter. Their quarters may differ."""
        if "sales_wide" in self._frames:
            return [self._frames["sales_wide"]]
        if "sales_wide" not in self._file_names:
            return [self.spark.read.parquet(str(self._tables / "sales_wide.parquet"))]
        return [self._open_wide(path) for path in self._wide_files()]

    def sales_lines(self) -> list[tuple[str, SortedLines]]:
        """Return (layout name, lines) for each sales extract, quarantining malformed CSV lines."""
        max_lines = MAX_RECORD_LINES if self._multiline_sales else 1
        classify_lines = partial(sort_lines, self.spark, max_lines=max_lines)
        readers = []
        if "sales_wide" in self._file_names and "sales_wide" not in self._frames:
            for path in self._wide_files():
                readers.append(partial(classify_lines, path, self._wide_schema(path)))
        else:
            readers += [
                partial(SortedLines.of_table, df) for df in self.wide_extracts()
            ]
        if "sales_long.csv" in self._file_names and "sales_long" not in self._frames:
            path = self._files / "sales_long.csv"
            schema = schemas.INPUTS["sales_long"]
            readers.append(partial(classify_lines, path, schema))
        else:
            readers.append(partial(SortedLines.of_table, self["sales_long"]))
        *wide_lines, long_lines = run_concurrently(self.spark, readers)
        return [
            *(("sales_wide", lines) for lines in wide_lines),
            ("sales_long", long_lines),
        ]

    def list_lines(self) -> list[tuple[str, SortedLines]]:
        """Return (name, lines) per lookup CSV, quarantining malformed lines and type mismatches."""
        names = [
            n
            for n in LOOKUP_INPUTS
            if f"{n}.csv" in self._file_names and n not in self._frames
        ]
        readers = [partial(self._sort_list, name) for name in names]
        return list(zip(names, run_concurrently(self.spark, readers))) if names else []

    def listed_anew(self) -> "Inputs":
        """Return a fresh instance for the same batch that picks up new or modified files."""
        sources = (self._tables, self._files, self._frames)
        return Inputs(self.spark, *sources, self._batch, self._multiline_sales)

    def fingerprint(self) -> dict[str, str]:
        """Fingerprint the inputs for change detection: files by listing, DataFrames by content.

        Other batches are excluded when a feed is a DataFrame or is partitioned by batch.
        """
        frames = {
            name: (
                df.filter(F.col("pt_batch_id") == self.batch)
                if name in CLAIM_FEEDS
                else df
            )
            for name, df in self._frames.items()
        }
        paths = []
        for name in {*schemas.INPUTS, "sales_wide"} - frames.keys():
            csv_name = name if name == "sales_wide" else f"{name}.csv"
            if csv_name in self._file_names:
                paths.append(self._files / csv_name)
            elif name in CLAIM_FEEDS and (folders := self._batch_folders(name)):
                paths += [
                    folder for batch, folder in folders.items() if batch == self.batch
                ]
            elif (self._tables / f"{name}.parquet").exists():
                paths.append(self._tables / f"{name}.parquet")
        files_fingerprint = fingerprints.fingerprint_files(
            self.spark, list(map(str, paths))
        )
        return {"files": files_fingerprint} | {
            name: fingerprints.fingerprint_rows(frames[name]) for name in frames
        }

    @cached_property
    def _file_names(self) -> list[str]:
        return self._files.names() if self._files else []

    def _batch_folders(self, feed: str) -> dict[str, Location]:
        """Map batch IDs to folders. Empty unless the feed is Parquet partitioned by batch."""
        if feed in self._frames or f"{feed}.csv" in self._file_names:
            return {}
        table_path = self._tables / f"{feed}.parquet"
        partitions = [
            name
            for name in table_path.names()
            if name.startswith(BATCH_PARTITION_PREFIX)
        ]
        return {
            unquote(name.removeprefix(BATCH_PARTITION_PREFIX)): table_path / name
            for name in partitions
        }

    def _newest_batches(self, feed: str) -> Iterator[str]:
        """Yield the IDs of non-empty batches, newest first. Partitions are read lazily."""
        folders = self._batch_folders(feed)
        if not folders:
            batch_ids = self[feed].agg(F.collect_set("pt_batch_id")).first()[0]
            yield from sorted(batch_ids, reverse=True)
        reader = self.spark.read.schema(schemas.INPUTS[feed])
        for batch in sorted(folders, reverse=True):
            if not reader.parquet(str(folders[batch])).isEmpty():
                yield batch

    def _derive(self, name: str) -> DataFrame | None:
        """Derive an input that has no Parquet table of its own. Return None for other inputs."""
        for code_system, code_list in CODE_LISTS.items():
            if name == code_list:
                return self["code_ref"].filter(F.col("code_system") == code_system)
        schema = schemas.INPUTS[name]
        if name == "analog_ref":
            return self["analogs"]
        if name == "routes":
            return self["analog_ref"].to(schema)
        if name == "mechanisms":
            return (
                self["analog_ref"].to(schema).unionByName(self["launches"].to(schema))
            )
        return None

    def _open(self, name: str) -> DataFrame:
        schema = schemas.INPUTS[name]
        if f"{name}.csv" not in self._file_names:
            return self.spark.read.schema(schema).parquet(
                str(self._tables / f"{name}.parquet")
            )
        path = self._files / f"{name}.csv"
        multiline = name != "sales_long" or self._multiline_sales
        df = read_csv(self.spark, path, schema, _optional_columns(name), multiline)
        return _with_code_system(df, name)

    def _sort_list(self, name: str) -> SortedLines:
        read_args = (
            self._files / f"{name}.csv",
            schemas.INPUTS[name],
            _optional_columns(name),
        )
        lines = sort_lines(self.spark, *read_args, MAX_RECORD_LINES, check_types=True)
        return replace(lines, loaded=_with_code_system(lines.loaded, name))

    def _wide_files(self) -> list[Location]:
        folder = self._files / "sales_wide"
        return [folder / name for name in folder.names()]

    def _wide_schema(self, path: Location) -> StructType:
        return schemas.build_wide_extract_schema(
            list(map(column_name, read_header(self.spark, path)))
        )

    def _open_wide(self, path: Location) -> DataFrame:
        schema = self._wide_schema(path)
        return read_csv(self.spark, path, schema, line_breaks=self._multiline_sales)
