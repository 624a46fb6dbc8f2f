"""Read and write UTF-8 delimited files with a header row, preserving values on a round trip."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.sources import folders, trees

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(trees)

MALFORMED_LINE = "malformed_line"

# Multiline CSV files are not splittable across tasks, so cap the records per file.
LINES_PER_FILE = 2_000_000

# Spark reads a quoted empty string as null unless nullValue is set to something else. This sentinel
# is used only by the reader: in the files, null is an empty field and an empty string is "".
_READ_NULL_SENTINEL = "\uffffnull\uffff"

# Matches a record whose line breaks are all inside balanced quotes.
_BALANCED_QUOTES_PATTERN = r'^(?:[^"\r\n]++|"[^"]*+")*+\z'


@dataclass(frozen=True)
class Dialect:
    """CSV format options. With ``quote_all``, null strings are read back as empty strings.

    ``line_breaks`` controls whether quoted fields may span lines. Files are splittable across
    tasks only when it is false.
    """

    separator: str
    quote_all: bool = False
    line_breaks: bool = True

    def options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            # Defaults to NUL, which would then be dropped from quoted strings.
            "charToEscapeQuoteEscaping": '"',
            "encoding": "UTF-8",
            "quoteAll": self.quote_all,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        }


COMMA = Dialect(",")
SEMICOLON = Dialect(";")
QUOTED_SEMICOLON = Dialect(";", quote_all=True)


def write_delimited(
    df: DataFrame, path: str, dialect: Dialect, order_by: Sequence[ColumnOrName] = ()
) -> None:
    """Write CSV files to a new folder. ``order_by`` sorts rows across files in file name order."""
    output_df = df.orderBy(*order_by) if order_by else df
    writer = output_df.write.options(**dialect.options())
    writer.options(lineSep="\n", maxRecordsPerFile=LINES_PER_FILE).csv(path)


def _build_reader(spark: SparkSession, dialect: Dialect):
    null_value = "" if dialect.quote_all else _READ_NULL_SENTINEL
    reader = spark.read.options(
        **dialect.options(), multiLine=dialect.line_breaks, nullValue=null_value
    )
    # In multiline mode, an unescaped quote would silently merge the following lines into one field.
    return (
        reader.option("unescapedQuoteHandling", "RAISE_ERROR")
        if dialect.line_breaks
        else reader
    )


def scan_delimited(
    spark: SparkSession, path: str, schema: str, dialect: Dialect
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record."""
    reader = _build_reader(spark, dialect).options(mode="FAILFAST", enforceSchema=False)
    df = reader.schema(schema).csv(path)
    return df.fillna("") if dialect.quote_all else df


def line_order() -> Column:
    """Return a sort key for the source order of :func:`scan_delimited` rows in unsplit files."""
    return F.struct(
        "_metadata.file_name", F.monotonically_increasing_id().alias("position")
    )


def relative_path_parts(spark: SparkSession, root: str) -> Column:
    """Return the URL-decoded components of each row's source file path, relative to ``root``."""
    path = F.regexp_replace(F.col("_metadata.file_path"), "^[^/]*(//[^/]*)?/", "")
    parts = F.split(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "/")
    return F.slice(parts, folders.path_depth(spark, root) + 1, F.size(parts))


def _list_hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """List dataset files that Spark ignores because their names start with ``_`` or ``.``.

    Inside a dataset folder, only files with the extension of ``suffix`` are included, which
    excludes markers such as ``_SUCCESS``.
    """
    folder, escaped_suffix = map(folders.literal_pattern, (folder, suffix))
    candidates, pattern = (
        folders.glob_paths(spark, f"{folder}/*{escaped_suffix}"),
        f"{folder}/*{escaped_suffix}/*",
    )
    while entries := folders.glob_paths(spark, pattern):
        candidates += [
            path for path in entries if path.endswith(suffix[suffix.rfind(".") :])
        ]
        pattern = f"{pattern[:-1]}[^_.]*/*"
    hidden_paths = (
        path for path in candidates if path.rpartition("/")[2].startswith(("_", "."))
    )
    return [path for path in hidden_paths if folders.is_file(spark, path)]


def _stage_hidden_files(spark: SparkSession, folder: str, files: Sequence[str]) -> str:
    """Copy hidden files to a staging folder with the dataset layout of ``folder``; return its path.

    The copy runs on the executors.
    """
    staging_dir = folders.create_scratch_folder(spark, "hidden-files")
    depth = folders.path_depth(spark, folder)
    path_pairs = []
    for index, path in enumerate(files):
        entry_name = path.split("/")[depth - folders.path_depth(spark, path)]
        folders.create_folder(spark, f"{staging_dir}/{entry_name}")
        path_pairs.append(
            (path, f"{staging_dir}/{entry_name}/part-{index}-{path.rpartition('/')[2]}")
        )
    paths_df = spark.createDataFrame(path_pairs, "source string, copy string")
    paths_df.mapInArrow(trees.copy_files, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()
    return staging_dir


def scan_datasets(
    spark: SparkSession, folder: str, suffix: str, schema: str, dialect: Dialect
) -> DataFrame:
    """Read every file or subfolder of ``folder`` ending in ``suffix``, including hidden ones.

    ``dataset`` holds the file or subfolder name without the suffix. Records that don't match
    ``schema`` are preserved verbatim in ``malformed_line``, which is null for valid rows. The read
    fails on a header mismatch or an unclosed quote that consumes subsequent lines.
    """
    df = _scan_dataset_files(spark, folder, suffix, schema, dialect)
    if hidden_files := _list_hidden_files(spark, folder, suffix):
        staging_dir = _stage_hidden_files(spark, folder, hidden_files)
        df = df.union(_scan_dataset_files(spark, staging_dir, suffix, schema, dialect))
    return df


def _scan_dataset_files(
    spark: SparkSession, folder: str, suffix: str, schema: str, dialect: Dialect
) -> DataFrame:
    schema = f"{schema}, {MALFORMED_LINE} string"
    entry_names = [
        name for name in folders.list_names(spark, folder) if name.endswith(suffix)
    ]
    if not entry_names:
        return spark.createDataFrame([], f"{schema}, dataset string")
    paths = [folders.literal_pattern(f"{folder}/{name}") for name in entry_names]
    entry_name = relative_path_parts(spark, folder)[0]
    reader = (
        _build_reader(spark, dialect).schema(schema).option("recursiveFileLookup", True)
    )
    df = reader.csv(
        paths, columnNameOfCorruptRecord=MALFORMED_LINE, enforceSchema=False
    )
    line = F.col(MALFORMED_LINE)
    has_unclosed_quote = line.rlike(r"[\r\n][^\r\n]") & ~line.rlike(
        _BALANCED_QUOTES_PATTERN
    )
    error_msg = F.concat(
        F.lit("unclosed quote in "), entry_name, F.lit(": "), F.left(line, F.lit(200))
    )
    return df.withColumns(
        {
            MALFORMED_LINE: F.when(
                has_unclosed_quote, F.raise_error(error_msg)
            ).otherwise(line),
            "dataset": F.left(entry_name, F.length(entry_name) - len(suffix)),
        }
    )
