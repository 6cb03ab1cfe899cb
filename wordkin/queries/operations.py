"""Queries that run request batches and validate the ranking files from previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.analysis.ranking_files import compare_editions, load_ranking_files
from wordkin.jobs.requests import RequestResultStore
from wordkin.operators.requests import validate_requests
from wordkin.plans.workspace import scratch_path
from wordkin.queries import sql
from wordkin.sources.tables import read_corpus, read_table

_CHECKED_REQUESTS = f"""
checked AS (
  SELECT request_id, corpus, {sql.ascii_lower("target_word")} AS target,
         coalesce(if(regexp_full_match(func_num, '[+-]?[0-9]+'), try_cast(func_num AS INT), 0), 0) AS func,
         CASE WHEN corpus IS NULL OR work_dir IS NULL OR out_dir IS NULL THEN 'missing_path'
              WHEN EXISTS (FROM run_requests e WHERE e.request_id < r.request_id
                           AND list_has_any([e.work_dir, e.out_dir], [r.work_dir, r.out_dir])) THEN 'path_taken'
              WHEN corpus NOT IN (SELECT corpus FROM posts) THEN 'missing_input'
              WHEN target_word IS NULL THEN 'missing_target'
              WHEN func NOT BETWEEN 0 AND 2 THEN 'unknown_function'
              ELSE 'ok' END AS status
  FROM run_requests r)"""

_PARSED_LINES = r"""
parsed AS (
  SELECT *, if(isfinite(try_cast(part.s AS DOUBLE)), try_cast(part.s AS DOUBLE), NULL) AS score,
         if(score IS NULL, NULL, part.w) AS word
  FROM (SELECT *, regexp_extract(line, '^[ \t]*(\d+\.\d+(?:E-?\d+)?)[ \t]+([a-z0-9_]+)[ \t]*$', ['s', 'w']) AS part
        FROM report_lines))"""

VALIDATE_RUN_REQUESTS_SQL = f"""WITH {sql.tokens()}, {_CHECKED_REQUESTS}
SELECT request_id, func, status, if(status = 'ok', count(row_id), NULL) AS n_docs,
       if(status = 'ok', count(*) FILTER (list_contains(words, target)), NULL) AS target_docs
FROM checked LEFT JOIN docs USING (corpus) GROUP BY request_id, func, status"""


def validate_run_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each request's parameters, directories, input and target presence before spending cluster time."""
    return validate_requests(
        read_table(spark, sf_dir, "run_requests"), read_corpus(spark, sf_dir)
    )


RUN_REQUEST_BATCH_SQL = f"""WITH {sql.tokens()}, {_CHECKED_REQUESTS},
asked AS (SELECT request_id, func, target, row_id, pos, word FROM checked JOIN tok USING (corpus) WHERE status = 'ok'),
dist AS (
  SELECT t.*, min(abs(t.pos - h.pos)) AS d
  FROM asked t LEFT JOIN (FROM asked WHERE word = target) h USING (request_id, row_id)
  WHERE t.word <> t.target GROUP BY ALL),
{sql.scored(f"[{sql.PRESENCE}, {sql.INVERSE}, {sql.SQRT}][func + 1]", "request_id")}, {sql.top(20, "request_id")}"""


def run_request_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every valid request with its own corpus, target and function, and return the top 20 words for each."""
    result_store = RequestResultStore(spark, scratch_path(spark, "sheet"))
    result_store.run(
        read_table(spark, sf_dir, "run_requests"), read_corpus(spark, sf_dir)
    )
    return result_store.rankings()


READ_RANKING_FILES_SQL = rf"""WITH {_PARSED_LINES}
SELECT report_id, edition, line_no,
       CASE WHEN score IS NULL THEN 'malformed'
            WHEN line_no > min(line_no) OVER (PARTITION BY report_id, edition, word) THEN 'repeated'
            WHEN score > lag(score IGNORE NULLS) OVER (PARTITION BY report_id, edition ORDER BY line_no)
              THEN 'out_of_order'
            ELSE 'ok' END AS status, score, word
FROM parsed WHERE NOT regexp_full_match(line, '[ \t]*')"""


def read_ranking_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load saved ranking files into a typed table, flagging malformed lines, duplicate words and out-of-order scores."""
    return load_ranking_files(
        read_table(spark, sf_dir, "report_lines"), scratch_path(spark, "reports")
    )


COMPARE_RANKING_FILES_SQL = f"""WITH {_PARSED_LINES},
firsts AS (
  SELECT report_id, edition, word, arg_min(score, line_no) AS score FROM parsed WHERE word NOTNULL GROUP BY ALL),
compared AS (
  SELECT report_id, CASE WHEN r.score IS NULL THEN 'missing' WHEN b.score IS NULL THEN 'extra'
                         WHEN abs(b.score - r.score) <= 1e-9 * greatest(b.score, r.score) THEN 'same'
                         ELSE 'changed' END AS outcome
  FROM (FROM firsts WHERE edition = 'baseline') b
  FULL JOIN (FROM firsts WHERE edition = 'rerun') r USING (report_id, word))
SELECT report_id, count(*) FILTER (outcome = 'same') AS n_same, count(*) FILTER (outcome = 'changed') AS n_changed,
       count(*) FILTER (outcome = 'missing') AS n_missing, count(*) FILTER (outcome = 'extra') AS n_extra,
       n_changed + n_missing + n_extra = 0 AS agrees
FROM (SELECT DISTINCT report_id FROM report_lines) LEFT JOIN compared USING (report_id) GROUP BY report_id"""


def compare_ranking_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each rerun with its baseline within a floating-point tolerance, ignoring the order of ties."""
    return compare_editions(read_table(spark, sf_dir, "report_lines"))
