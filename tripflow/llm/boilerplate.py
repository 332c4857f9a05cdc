"""Remove boilerplate lines that repeat across a site's pages, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import LookupTable, row_key, unique_column_name
from tripflow.workspace import materialize, passing_tables

_WHITESPACE_CHARS = " \t\r"


def drop_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove from ``text`` each line that appears on more than ``ratio`` of its host's pages.

    Adds ``n_lines`` (before removal) and ``n_dropped``. A line must also appear on at least ``min_pages``
    pages, or small sites would lose all their text. Lines are split on line feeds, trimmed and compared
    by 64-bit hash. Blank lines are kept, as are lines whose page frequency is exactly ``ratio``.

    A line counts once per page. Identical texts on a host, including duplicate rows, count as one page, so
    a heavily duplicated article isn't mistaken for boilerplate. Null texts stay null and aren't counted as
    pages. Rows with a null host form one site. Every row is kept, regardless of id, even if its text
    becomes empty.
    """
    host = F.col(host) if isinstance(host, str) else host
    lines = F.split("text", "\n")
    with passing_tables() as keep_only:
        hashed_pages = docs.filter(F.col("text").isNotNull()).select(
            row_key(host).alias("key"),
            F.xxhash64(host).alias("host"),
            F.transform(lines, _line_hash).alias("lines"),
        )
        pages = materialize(hashed_pages, "page-lines")
        page_lines = pages.select(
            "key", "host", F.posexplode("lines").alias("position", "line")
        ).filter("line is not null")
        matches = _find_boilerplate_lines(pages, ratio, min_pages).attach(
            page_lines, F.struct("host", "line"), "semi", F.col("key")
        )
        dropped_col = unique_column_name(docs, "dropped")
        lines_col = unique_column_name(docs, "lines")
        drop_lookup = LookupTable(
            matches.groupBy("key").agg(F.collect_set("position").alias(dropped_col)),
            "dropped-lines",
        )
        keep_only(drop_lookup.table)

    joined_docs = drop_lookup.attach(docs, row_key(host)).withColumn(lines_col, lines)
    dropped_positions, lines = F.col(dropped_col), F.col(lines_col)
    content_lines = F.transform(
        F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), dropped_positions
        ),
        lambda i: lines[i],
    )
    output_columns = {
        "text": F.when(dropped_positions.isNull(), F.col("text")).otherwise(
            F.array_join(content_lines, "\n")
        ),
        "n_lines": F.zeroifnull(F.array_size(lines)).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(dropped_positions)).cast("long"),
    }
    return joined_docs.withColumns(output_columns).drop(dropped_col, lines_col)


def url_host(url: str | Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int
) -> LookupTable:
    """Find each host's frequent lines. A null sentinel line per page lets the same aggregation count its pages."""
    distinct_pages = pages.select("host", "key.content", "lines").distinct()
    lines = distinct_pages.select(
        "host",
        F.explode(F.expr("array_union(lines, array(bigint(null)))")).alias("line"),
    )
    line_counts = materialize(
        lines.groupBy("host", "line").count().filter(F.col("count") >= min_pages),
        "line-counts",
    )
    host_totals = LookupTable(
        line_counts.filter("line is null").selectExpr("host", "count as total"),
        "host-totals",
    )
    line_stats = host_totals.attach(
        line_counts.filter("line is not null"), F.col("host"), "inner", F.col("line")
    )
    frequent_lines = line_stats.filter(F.expr("count / total") > ratio)
    return LookupTable(
        frequent_lines.select(F.struct("host", "line").alias("site_line")),
        "boilerplate",
    )
