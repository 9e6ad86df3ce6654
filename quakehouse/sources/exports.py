"""Read landed CSV exports, keeping the physical line number of each record.

Spark's CSV reader cannot skip a preamble or report a record's line number, which deduplication needs in order to keep
the first report of each event. Files are therefore scanned as text in input splits, which parallelizes a large export
across tasks. A cumulative sum of the line counts per split converts row positions into line numbers.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quakehouse.config import DEFAULT_SETTINGS, UNKNOWN_NUMBER, Settings
from quakehouse.functions.parsing import parse_date, strip
from quakehouse.operators.relational import broadcast_if_small
from quakehouse.schemas import BRONZE, EXPORT_FIELDS, EXPORT_ORDER_COLUMNS
from quakehouse.sources.scratch import stage

_SPLIT_KEY = ["id_archivo", "split_start"]
# Matches a CSV field and its trailing comma. ``from_csv`` is not used because it cannot count a line's fields, drops
# a trailing NUL from a quoted field, and fails the job on lines with too many fields.
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read the CSV files in a landing folder as decoded lines, in batch or streaming mode."""
    return reader.text(folder, pathGlobFilter="*.csv").select(
        F.substring_index("_metadata.file_name", ".", 1)
        .try_cast("bigint")
        .alias("id_archivo"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.decode(F.col("value").cast("binary"), settings.encoding).alias("texto"),
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _is_header(line: Column) -> Column:
    """Check whether a line matches the expected header after trimming names and replacing spaces with underscores."""
    column_names = F.transform(
        _split_fields(line), lambda name: F.translate(strip(_unquote(name)), " ", "_")
    )
    return line.contains(EXPORT_FIELDS[0]) & (
        column_names == F.lit(list(EXPORT_FIELDS))
    )


def _pin_input_splits(df: DataFrame) -> DataFrame:
    """Pin the current physical plan. Replanning the scan could produce different splits after a cluster resize."""
    spark = df.sparkSession
    planned_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            planned_rdd, df._jdf.schema(), False
        ),
        spark,
    )


@dataclass(frozen=True)
class Exports:
    """Scanned export lines with per-split metadata: line count, line number offset and header validity."""

    lines: DataFrame
    splits: DataFrame
    settings: Settings

    @classmethod
    def index(
        cls,
        scanned_df: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        manifest_df: DataFrame | None = None,
    ) -> "Exports":
        """Count lines per split and validate headers. If a manifest is provided, ignore files not listed in it.

        Only the split metadata is staged. The lines are rescanned with the same splits when they are parsed.
        """
        lines_df = _pin_input_splits(
            scanned_df.withColumn("position", F.monotonically_increasing_id())
        )
        split_stats_df = lines_df.groupBy(*_SPLIT_KEY).agg(
            F.count("*").alias("lines"),
            F.max("position").alias("last_position"),
            F.collect_list(F.when(_is_header(F.col("texto")), F.col("position"))).alias(
                "header_positions"
            ),
        )
        file_window = Window.partitionBy("id_archivo")
        offset = F.sum("lines").over(file_window.orderBy("split_start")) - F.col(
            "last_position"
        )
        has_header = F.array_contains(
            "header_positions", settings.header_line - F.col("offset")
        )
        splits_df = split_stats_df.withColumn("offset", offset).withColumn(
            "accepted", F.max(has_header).over(file_window)
        )
        exports = cls(
            lines_df,
            splits_df.select(*_SPLIT_KEY, "lines", "offset", "accepted"),
            settings,
        )
        return (
            replace(exports, splits=stage(exports.splits))
            if manifest_df is None
            else exports.only(manifest_df)
        )

    def only(self, files_df: DataFrame) -> "Exports":
        """Filter to the exports whose ``id_archivo`` appears in ``files_df``."""
        return replace(
            self, splits=stage(self.splits.join(files_df, "id_archivo", "left_semi"))
        )

    @property
    def accepted_splits(self) -> DataFrame:
        """The splits of files with a valid header."""
        return self.splits.where("accepted").select(*_SPLIT_KEY, "offset")

    def line_counts(self) -> DataFrame:
        """Return ``id_archivo`` and ``total_lineas_archivo`` for each non-empty file."""
        return self.splits.groupBy("id_archivo").agg(
            F.sum("lines").alias("total_lineas_archivo")
        )

    def body(self) -> DataFrame:
        """Return the lines after a valid header, with their ``fields`` and ``field_count`` (0 for blank lines)."""
        line = F.col("texto")
        return (
            self.lines.join(broadcast_if_small(self.accepted_splits), _SPLIT_KEY)
            .withColumn("linea", F.col("position") + F.col("offset"))
            .where(F.col("linea") > self.settings.header_line)
            .select(
                *EXPORT_ORDER_COLUMNS,
                line,
                line.rlike(r"^[ \t]*\z").alias("is_blank"),
                _split_fields(line).alias("fields")
            )
            .withColumn(
                "field_count", F.when(F.col("is_blank"), 0).otherwise(F.size("fields"))
            )
        )

    def records(self, run_time: str) -> DataFrame:
        """Parse the lines into Bronze records.

        Missing fields are padded with nulls. Lines with extra fields are truncated to ten, and the original line is
        preserved in ``linea_corrupta``.
        """
        raw_fields = {
            name: _unquote(F.get("fields", index))
            for index, name in enumerate(EXPORT_FIELDS)
        }
        cleaned_fields = {
            name: F.when(~F.col(name).isin(*self.settings.missing_tokens), F.col(name))
            for name in raw_fields
        }
        corrupt_line = F.when(F.col("field_count") > len(EXPORT_FIELDS), F.col("texto"))
        year = F.year(parse_date(F.col("Fecha"), self.settings.date_format))
        lineage_columns = {"ingesta_ts": F.lit(run_time), "capa": F.lit("bronze")}
        return (
            self.body()
            .where(~F.col("is_blank"))
            .withColumns(raw_fields)
            .withColumns(cleaned_fields)
            .withColumns(
                {
                    "linea_corrupta": corrupt_line,
                    "anio_evento": F.coalesce(year, F.lit(UNKNOWN_NUMBER)),
                }
                | lineage_columns
            )
            .select(*BRONZE)
        )

    def set_aside(self, manifest_df: DataFrame) -> DataFrame:
        """Return the manifest files rejected for a missing or invalid header, with the rejection reason."""
        line_count = F.col("total_lineas_archivo")
        reason = (
            F.when(line_count == 0, "archivo vacio")
            .when(line_count < self.settings.header_line, "sin cabecera")
            .otherwise("cabecera distinta")
        )
        rejected_df = manifest_df.join(self.accepted_splits, "id_archivo", "left_anti")
        return rejected_df.select("id_archivo", "archivo", reason.alias("motivo"))
