"""Queries over the log text (``log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import words
from rivulet.operators.layout import number_within_partitions, repeat_rows
from rivulet.sources.tables import read_table
from rivulet.sources.text import read_numbered, read_text, write_text
from rivulet.session import new_run_dir


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Occurrences of every word over all log lines (case and Unicode kept).

    The counts are written as a Parquet table under ``out`` (default: a fresh folder under
    the session's shared folder) and returned read back from it.
    """
    target = out or new_run_dir(spark, "word_count")
    counts = words.word_count(log_lines(spark, folder).select("line"))
    counts.write.mode("errorifexists").parquet(target)
    return spark.read.schema(counts.schema).parquet(target)


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word within each log file."""
    return words.word_count(log_lines(spark, folder).select("file_name", "line"), by=("file_name",))


def word_prefix_filter(spark: SparkSession, folder: str, prefix: str = "h") -> DataFrame:
    """Every token occurrence that starts with ``prefix`` (case-sensitive)."""
    return words.words_with_prefix(log_lines(spark, folder).select("line"), prefix)


def word_text_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every token occurrence as one line of a text folder, then read the folder back.

    The write refuses an existing target.  With no ``out``, a fresh folder under the
    session's shared folder is used.
    """
    target = out or new_run_dir(spark, "word_text_sink")
    write_text(words.explode_words(log_lines(spark, folder).select("line")), target, col="word")
    return read_text(spark, target)


def sorted_words_by_line_parity(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Tokens placed in two partitions by line parity, each sorted descending.

    Odd lines go to partition 1 and even lines to partition 0.  When ``out`` is given,
    one text file per partition is written there.  Returns ``(pid, pos, word)`` where
    ``pos`` is the 1-based position inside the partition's descending order.

    Each partition sorts its distinct words with their counts and then repeats them in place,
    so a task's memory follows the vocabulary, not the length of the text.
    """
    toks = words.explode_words(lines, keep=("line_no",)).select(
        (F.col("line_no") % 2).cast("int").alias("_parity"), "word"
    )
    counts = toks.groupBy("_parity", "word").agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.repartitionById(2, F.col("_parity")).sortWithinPartitions(F.col("word").desc())
    placed = repeat_rows(ordered, "_n").select("word")
    if out is not None:  # sorted once: the result is what was written
        write_text(placed, out, col="word")
        return read_numbered(lines.sparkSession, out).withColumnRenamed("line", "word")
    return number_within_partitions(placed).select(
        F.col("pid").cast("int"), F.col("pos").cast("long"), "word"
    )


def words_sorted_within_partitions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Log words sorted descending inside two partitions split by line parity.

    One text file per partition is written under ``out`` (default: a fresh folder under
    the session's shared folder).
    """
    target = out or new_run_dir(spark, "words_sorted")
    return sorted_words_by_line_parity(log_lines(spark, folder).select("line_no", "line"), out=target)


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best set each log file apart: frequent in it, rare elsewhere."""
    return words.keywords(log_lines(spark, folder).select("file_name", "line"), "file_name")


# Expected-result SQL (DuckDB) for the log queries.  Token rules: single-space split, trailing
# empty pieces dropped, a non-empty all-space line gives no token.
LOG_TOKENS_SQL = """
SELECT file_name, line_no, unnest(
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
FROM log_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({LOG_TOKENS_SQL}) GROUP BY word"

WORD_COUNT_PER_FILE_SQL = f"SELECT file_name, word, count(*) AS n FROM ({LOG_TOKENS_SQL}) GROUP BY file_name, word"

WORD_PREFIX_FILTER_SQL = f"SELECT word FROM ({LOG_TOKENS_SQL}) WHERE starts_with(word, 'h')"

WORD_LINES_SQL = f"SELECT word AS line FROM ({LOG_TOKENS_SQL})"

WORDS_SORTED_BY_PARITY_SQL = f"""
SELECT (line_no % 2)::INT AS pid,
       row_number() OVER (PARTITION BY line_no % 2 ORDER BY word DESC) AS pos,
       word
FROM ({LOG_TOKENS_SQL})
"""

SLIDING_FIVE_COUNTS_SQL = f"""
SELECT word, least(row_number() OVER (PARTITION BY word), 5) AS n FROM ({LOG_TOKENS_SQL})
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS files
  FROM ({LOG_TOKENS_SQL}) WHERE word <> '' GROUP BY file_name, word
), scored AS (
  SELECT *, round(n * ln((1 + (SELECT count(DISTINCT file_name) FROM log_lines)) / (1 + files)), 6) AS score FROM counts
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INT AS place, word, n, files, score
FROM scored QUALIFY place <= 10
"""
