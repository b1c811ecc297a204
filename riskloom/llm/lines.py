"""Deleting later copies of repeated runs of lines, in built-in expressions.

Each document becomes a sequence of line ids. The longest-common-prefix intervals of their suffix array show which
blocks of lines also start earlier in the corpus, and blocks that continue each other join into maximal runs. Only
ids go through the doubling rounds; the texts are shuffled once, to meet their runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import extend, aggregate_by
from riskloom.llm.frames import ROW_COL, document_key, let, unwrap_rows, wrap_rows
from riskloom.llm.suffix_array import repeated_suffixes
from riskloom.operators.joins import lookup_join

_LINES_EXPR = r"split(text, '\n')"
_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r')"
_SEQUENCE_WINDOW = "PARTITION BY sequence ORDER BY position"


def find_repeated_line_runs(
    docs: DataFrame,
    min_lines: int = 2,
    long_line_chars: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_line_count: int = 20,
) -> DataFrame:
    """The maximal runs that ``drop_repeated_lines`` deletes, each with the earlier place that it repeats.

    The columns are the id, ``first_line``, ``n_lines``, ``source_id`` and ``source_line``. Lines are counted from 0
    without the blank ones. Runs that repeat different places may overlap.
    """
    return _find_repeated_runs(
        docs, min_lines, long_line_chars, id_col, text_col, frequent_line_count
    ).select(
        F.col("sequence.id").alias(id_col),
        "first_line",
        "n_lines",
        F.col("source.sequence.id").alias("source_id"),
        F.col("source.position").alias("source_line"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    long_line_chars: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_line_count: int = 20,
) -> DataFrame:
    """Rewrite the texts without their repeated lines, and add ``n_lines_removed`` and ``longest_run``.

    A line goes if it lies in a run of at least ``min_lines`` lines that also starts earlier, or if it occurs earlier
    and is no chance repeat: it has at least ``long_line_chars`` characters, or the corpus holds it at least
    ``frequent_line_count`` times. Earlier means a smaller id, or further up in the same text, and is judged on the
    input. Lines are compared without the blanks around them. Blank lines never count, and go only from between two
    lines that go.

    Null and empty texts stay as they are, and a text that loses everything becomes blank. A null id is the
    smallest, and equal ids are ordered by a hash of the text. Rows equal in id and text are one document: all stay,
    with the same result. Other columns pass through, except that the two new ones are replaced.
    """
    runs = aggregate_by(
        _find_repeated_runs(
            docs, min_lines, long_line_chars, id_col, text_col, frequent_line_count
        ),
        ["sequence"],
        runs="sort_array(collect_list(struct(first_line AS first, first_line + n_lines - 1 AS last)))",
        longest_run="max(n_lines)",
    )
    joined = wrap_rows(docs, sequence=document_key(id_col, text_col)).join(
        runs, "sequence", "left"
    )
    # Both ends of the runs rise, so what stays are the gaps between neighbouring runs.
    gap_start = "if(k = 0, 0, line_no[runs[k - 1].last] + 1)"
    gap_end = "if(k = size(runs), size(lines), line_no[runs[k].first])"
    runs_touch = "get(runs, k).first <= get(runs, k - 1).last + 1"
    gap = f"slice(lines, {gap_start} + 1, if({runs_touch}, 0, {gap_end} - {gap_start}))"
    numbers = f"array_compact(transform(lines, (line, i) -> if({_TRIMMED_LINE_EXPR} = '', NULL, i)))"
    kept = let(
        "lines",
        _LINES_EXPR,
        let(
            "line_no",
            numbers,
            f"flatten(transform(sequence(0, size(runs)), k -> {gap}))",
        ),
    )
    removed = "transform(runs, (run, k) -> run.last - greatest(run.first - 1, get(runs, k - 1).last))"
    return unwrap_rows(
        joined.withColumn("text", F.col(ROW_COL)[text_col]),
        **{text_col: F.expr(rf"if(runs IS NULL, text, array_join({kept}, '\n'))")},
        n_lines_removed=F.expr(
            f"coalesce(aggregate({removed}, 0, (total, n) -> total + n), 0)"
        ),
        longest_run=F.expr("coalesce(longest_run, 0)"),
    )


def _find_repeated_runs(
    docs: DataFrame,
    min_lines: int,
    long_line_chars: int,
    id_col: str,
    text_col: str,
    frequent_line_count: int,
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    texts = docs.select(
        document_key(id_col, text_col).alias("sequence"), F.col(text_col).alias("text")
    )
    line_ids = (
        f"transform(array_remove(transform({_LINES_EXPR}, line -> {_TRIMMED_LINE_EXPR}), ''), "
        f"line -> struct(unhex(md5(line)) AS symbol, length(line) >= {long_line_chars} AS is_long))"
    )
    lines = texts.selectExpr("sequence", f"posexplode({line_ids}) AS (position, line)")
    symbols = extend(
        lines, symbol="line.symbol", short_line="if(line.is_long, NULL, line.symbol)"
    ).drop("line")
    suffixes = repeated_suffixes(symbols, exact_depth=min_lines)
    # Counted among the suffixes, where repeated rows have become one document.
    counted = aggregate_by(
        suffixes,
        ["short_line"],
        is_frequent=f"count(short_line) >= {frequent_line_count}",
    )
    later = suffixes.filter("match_length > 0")
    copies = lookup_join(
        later, counted.filter("is_frequent"), ["short_line"], "sequence", "left"
    )
    blocks = copies.filter(
        f"match_length >= {min_lines} OR short_line IS NULL OR is_frequent"
    ).selectExpr(
        "sequence",
        "position",
        "source",
        f"position + if(match_length >= {min_lines}, match_length, 1) AS stop",
        "struct(source.sequence, source.position - position AS shift) AS diagonal",
    )
    return _merge_into_maximal_runs(blocks)


def _merge_into_maximal_runs(blocks: DataFrame) -> DataFrame:
    """Drop the blocks that lie inside another, and join those that continue the copy of one place."""
    reach = f"max(stop) OVER ({_SEQUENCE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    outer = extend(blocks, reach=reach).filter("stop > coalesce(reach, 0)")
    marked = extend(
        outer,
        begins=f"if(position <= reach AND diagonal = lag(diagonal) OVER ({_SEQUENCE_WINDOW}), 0, 1)",
    )
    return aggregate_by(
        extend(marked, run_no=f"sum(begins) OVER ({_SEQUENCE_WINDOW})"),
        ["sequence", "run_no"],
        first_line="min(position)",
        n_lines="max(stop) - min(position)",
        source="min(source)",
    )
