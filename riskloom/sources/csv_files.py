"""CSV readers and writers for single-schema exports, headerless exports and deliveries with per-file schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.frames import (
    add_non_inlined_column,
    extend,
    create_local_dataframe,
    aggregate_by,
)
from riskloom.functions.numbers import (
    finite_or_null,
    is_blank,
    is_finite,
    parse_doubles,
)
from riskloom.functions.text import string_array_literal
from riskloom.operators.joins import lookup_join
from riskloom.operators.validation import cast_to_doubles, select_source_columns
from riskloom.profiles import Profile, numbered_names
from riskloom.sources.storage import Location, materialize

LINES_PER_PART = 1_000_000


def read_export(spark: SparkSession, path: str, profile: Profile) -> DataFrame:
    """Read canonical rows from CSV files that share a header of either canonical or source column names.

    A missing column or mismatched header is an error. If there is no ID column, the ID is a hash of the row's values.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', recursiveFileLookup=True
    )
    if profile.id_column in raw_df.columns:
        id_expr = profile.id_column
    else:
        raw_df = select_source_columns(raw_df, profile)
        id_expr = f"xxhash64(*) AS {profile.id_column}"
    columns = (
        profile.columns
        if set(profile.columns) <= set(raw_df.columns)
        else profile.source_columns
    )
    return cast_to_doubles(raw_df, columns, profile.columns, id_expr)


def read_headerless(
    lines_df: DataFrame,
    id_columns: Sequence[str] = ("tx_id", "time_step"),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Parse headerless CSV lines by position: ``id_columns`` as integers, then ``features`` as doubles.

    If ``features`` is omitted, they are named ``f1`` onwards and their count is inferred from the most common field
    count. Blank lines are skipped. Unparseable or non-finite values become null and are listed in ``reasons``,
    which also flags lines with the wrong field count.
    """
    split_df = extend(
        lines_df.filter(f"NOT {is_blank('line')}"), cells="split(line, ',')"
    )
    if features is None:
        n_fields = split_df.selectExpr("coalesce(mode(size(cells), true), 0)").first()[
            0
        ]
        features = numbered_names("f", n_fields - len(id_columns))
    column_names = [*id_columns, *features]
    integer_expr = "if(cell RLIKE '^ *[0-9]+ *$', try_cast(cell AS BIGINT), NULL)"
    is_valid_expr = f"if(i < {len(id_columns)}, get(parsed.ids, i) IS NOT NULL, {is_finite('get(parsed.numbers, i)')})"
    errors_expr = f"transform({string_array_literal(column_names)}, (name, i) -> if({is_valid_expr}, NULL, concat(name, ':bad_cell')))"
    ids_expr = f"transform(slice(cells, 1, {len(id_columns)}), cell -> {integer_expr})"
    parsed_df = add_non_inlined_column(
        split_df,
        "parsed",
        f"struct({ids_expr} AS ids, {parse_doubles('cells')} AS numbers)",
    )
    return parsed_df.selectExpr(
        *lines_df.columns,
        f"if(size(cells) = {len(column_names)}, array_compact({errors_expr}), array('line:wrong_width')) AS reasons",
        *(f"get(parsed.ids, {i}) AS {name}" for i, name in enumerate(id_columns)),
        *(
            f"{finite_or_null(f'get(parsed.numbers, {i})')} AS {name}"
            for i, name in enumerate(features, len(id_columns))
        ),
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based) and ``line``. File names must be unique."""
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return _number_lines(spark.read.text(paths), file_name=file_name_expr)


def read_parts(folder: Location) -> DataFrame:
    """Read the lines written by ``write_cells`` and ``append_lines``, numbered within each ``part`` of a file."""
    text_df = folder.spark.read.schema(
        "value string, file_name string, part string"
    ).text(folder.path)
    if not text_df.inputFiles():
        return create_local_dataframe(
            folder.spark,
            [],
            "file_name string, part bigint, line_no bigint, line string",
        )
    return _number_lines(
        text_df, file_name="coalesce(file_name, '')", part="bigint(part)"
    )


def get_output_positions(cells: DataFrame) -> DataFrame:
    """Map each source line number (``delivered_no``) to its ``part`` and ``line_no`` in the ``write_cells`` output."""
    line_no_expr = "row_number() OVER (PARTITION BY file_name, part ORDER BY line_no) + 1L AS line_no"
    return _with_part(cells).selectExpr(
        "file_name", "part", "line_no AS delivered_no", line_no_expr
    )


def _number_lines(text: DataFrame, **key_exprs: str) -> DataFrame:
    """Number the lines of each file.

    Lines are numbered per block and offset by the preceding blocks' line counts, so large files are still read in
    parallel.
    """
    lines_df = materialize(
        text.selectExpr(
            *(f"{expr} AS {name}" for name, expr in key_exprs.items()),
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    blocks_df = aggregate_by(
        lines_df, [*key_exprs, "block"], size="count(*)", first="min(serial)"
    )
    offset_expr = f"sum(size) OVER (PARTITION BY {', '.join(key_exprs)} ORDER BY block) - size - first + 1 AS shift"
    joined_df = lookup_join(
        lines_df,
        blocks_df.selectExpr(*key_exprs, "block", offset_expr),
        [*key_exprs, "block"],
        spread_by="block",
    )
    return joined_df.selectExpr(*key_exprs, "serial + shift AS line_no", "line")


def stream_paths(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the glob-escaped ``path`` of each new file, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(folder)
    return files_df.select(
        F.regexp_replace("path", r"[\[\]{}*?\\]", r"\\$0").alias("path")
    )


def write_cells(
    cells: DataFrame, column_names: Sequence[str], folder: Location
) -> None:
    """Write each file's ``cells`` as CSV with ``column_names`` as the header, overwriting ``folder``.

    Output is partitioned as ``file_name=<name>/part=<number>``. Large files are split into parts written in parallel.
    """
    sorted_df = _repartition_by_part(
        _with_part(cells.select("file_name", "line_no", "cells"))
    )
    column_exprs = (f"cells[{i}] AS `{name}`" for i, name in enumerate(column_names))
    folder.write_csv(
        sorted_df.selectExpr("file_name", "part", *column_exprs), ["file_name", "part"]
    )


def append_lines(lines_df: DataFrame, folder: Location) -> None:
    """Append files' lines verbatim to a ``write_cells`` output directory. Every part starts with the header."""
    with_part_df = _with_part(lines_df)
    parts_df = with_part_df.select("file_name", "part").distinct()
    headers_df = parts_df.join(
        lines_df.filter("line_no = 1"), "file_name", "left"
    ).fillna(1, ["line_no"])
    text_df = _repartition_by_part(
        with_part_df.filter("line_no != 1").unionByName(headers_df)
    ).select("file_name", "part", "line")
    text_df.write.mode("append").partitionBy("file_name", "part").text(folder.path)


def _with_part(lines_df: DataFrame) -> DataFrame:
    return extend(lines_df, part=f"line_no div {LINES_PER_PART}")


def _repartition_by_part(lines_df: DataFrame) -> DataFrame:
    return lines_df.repartition("file_name", "part").sortWithinPartitions(
        "file_name", "part", "line_no"
    )
