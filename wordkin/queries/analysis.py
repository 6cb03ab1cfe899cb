"""Queries that compare rankings, explain them and test their robustness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordkin.analysis import comparisons, curves, evidence
from wordkin.plans.workspace import scratch_path
from wordkin.queries import sql
from wordkin.sources.parquet import publish_table
from wordkin.sources.tables import read_corpus, read_table


def _top_associates_sql(target: str) -> str:
    return f"""{sql.distances(target)}, {sql.scored()}, {sql.ranked()},
leaders AS (FROM ranked WHERE rank <= 100)"""


WEIGHT_CURVE_SCORES_SQL = f"""WITH {sql.distances("capital")},
steps AS (FROM weight_steps WHERE from_distance IS NOT NULL AND weight IS NOT NULL),
sound AS (SELECT curve FROM steps GROUP BY curve HAVING bool_and(isfinite(weight) AND weight >= 1)),
weighed AS (
  SELECT curve, word, d, (SELECT arg_max(weight, (from_distance, weight)) FROM steps
                          WHERE steps.curve = sound.curve AND from_distance <= d) AS step
  FROM dist, sound),
{sql.scored("coalesce(step, 1)", "curve", "weighed")}, {sql.top(100, "curve")}"""


def weight_curve_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 words for "capital" per user-defined curve. Invalid curves go to a separate table."""
    steps = read_table(spark, sf_dir, "weight_steps")
    publish_table(curves.rejected_curves(steps), scratch_path(spark, "rejected-curves"))
    return curves.rank_by_curve(read_corpus(spark, sf_dir), steps, "capital")


RANKING_BY_BOARD_SQL = f"""WITH {sql.distances("capital")}, {sql.scored(by="board")},
{sql.top(20, "board", "s >= 2 AND board IS NOT NULL")}"""


def ranking_by_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 words for "capital" per board, to compare associations across communities."""
    return comparisons.rank_by_group(read_corpus(spark, sf_dir), "capital", "board")


COMPARE_WEIGHTS_SQL = f"""WITH {sql.distances("freedom")},
weighed AS (SELECT word, d, unnest([0, 1, 2]) AS func, unnest([{", ".join(sql.WEIGHTS)}]) AS weight FROM dist),
{sql.scored("weight", "func", "weighed")}, {sql.ranked("func")}
SELECT word, p.score AS score_0, i.score AS score_1, r.score AS score_2,
       p.rank AS rank_0, i.rank AS rank_1, r.rank AS rank_2
FROM ranked p JOIN ranked i USING (word) JOIN ranked r USING (word)
WHERE p.func = 0 AND i.func = 1 AND r.func = 2 AND least(p.rank, i.rank, r.rank) <= 100"""


def compare_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare word scores and ranks for "freedom" across the three weight functions."""
    return comparisons.compare_weights(read_corpus(spark, sf_dir), "freedom")


CONTRAST_TARGETS_SQL = f"""WITH {sql.tokens()},
flags AS (
  SELECT row_id, target, list_contains(words, target) AS met FROM docs, unnest(['landmark', 'monument']) t(target)),
dist AS (
  SELECT target, word, if(met, 1, NULL) AS d FROM tok JOIN flags USING (row_id)
  WHERE word NOT IN ('landmark', 'monument')),
{sql.scored(by="target")}
SELECT t.target, row_number() OVER (PARTITION BY t.target ORDER BY round(t.score - o.score, 6) DESC, word) AS rank,
       word, t.score, o.score AS other_score
FROM scored t JOIN scored o USING (word) WHERE round(t.score - o.score, 6) > 0 QUALIFY rank <= 100"""


def contrast_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words that best distinguish between "landmark" and "monument"."""
    return comparisons.contrast_targets(
        read_corpus(spark, sf_dir), "landmark", "monument"
    )


ASSOCIATION_SHIFT_SQL = f"""WITH {sql.distances("capital")}, {sql.scored(by="corpus")}, {sql.ranked("corpus")}
SELECT word, e.score AS score_before, l.score AS score_after, e.rank AS rank_before, l.rank AS rank_after,
       e.rank - l.rank AS rise
FROM (FROM ranked WHERE corpus = 'y2005') e FULL JOIN (FROM ranked WHERE corpus = 'y2006') l USING (word)
WHERE least(e.rank, l.rank) <= 100"""


def association_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rank changes for "capital" between 2005 and 2006, including words ranked in only one year."""
    return comparisons.association_shift(
        read_corpus(spark, sf_dir), "capital", "y2005", "y2006"
    )


_MONTHLY_POSTS = "(SELECT text, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS posted FROM posts)"

ROLLING_ASSOCIATION_SQL = f"""WITH {sql.distances("freedom", _MONTHLY_POSTS)},
windowed AS (
  FROM dist JOIN (SELECT DISTINCT posted AS month FROM docs) ON date_diff('month', posted, month) BETWEEN 0 AND 2),
{sql.scored(by="month", source="windowed")}, {sql.top(20, "month", "s >= 2")}"""


def rolling_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 words for "freedom" per month, over a trailing three-month window."""
    return comparisons.rolling_association(read_corpus(spark, sf_dir), "freedom")


DIRECTIONAL_ASSOCIATION_SQL = f"""WITH {sql.tokens()},
sides AS (
  SELECT row_id, t.pos, t.word, min(h.pos - t.pos) FILTER (h.pos > t.pos) AS ahead,
         min(t.pos - h.pos) FILTER (h.pos < t.pos) AS behind
  FROM tok t LEFT JOIN (FROM tok WHERE word = 'capital') h USING (row_id) WHERE t.word <> 'capital' GROUP BY ALL),
dist AS (SELECT word, unnest(['before', 'after']) AS side, unnest([ahead, behind]) AS d FROM sides),
{sql.scored(sql.INVERSE, "side")}, {sql.top(100, "side", "s > 0")}"""


def directional_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the words that precede "capital" separately from those that follow it."""
    return comparisons.directional_association(read_corpus(spark, sf_dir), "capital")


CONCORDANCE_SQL = f"""WITH {sql.tokens()}
SELECT docs.doc_id, pos, array_to_string(words[greatest(pos - 4, 1):pos], ' ') AS left_context,
       array_to_string(words[pos + 2:pos + 6], ' ') AS right_context
FROM tok JOIN docs USING (row_id) WHERE word = 'monument'"""


def concordance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every occurrence of "monument" with five words of context on either side."""
    return evidence.concordance(read_corpus(spark, sf_dir), "monument")


ASSOCIATION_EVIDENCE_SQL = f"""WITH {_top_associates_sql("capital")}
SELECT word, row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, doc_id) AS place, doc_id,
       count(*) AS contribution, count(*) / s AS share
FROM dist JOIN leaders USING (word) WHERE d IS NOT NULL GROUP BY word, s, doc_id QUALIFY place <= 3"""


def association_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 3 contributing records per top word for "capital", to detect scores driven by one message."""
    return evidence.top_contributors(read_corpus(spark, sf_dir), "capital")


ASSOCIATION_SIGNIFICANCE_SQL = f"""WITH {sql.distances("capital")},
counts AS (
  SELECT word, count(DISTINCT row_id) AS n_docs, count(DISTINCT row_id) FILTER (d IS NOT NULL) AS both_docs,
         (SELECT count(*) FROM docs) AS n, (SELECT count(*) FROM docs WHERE list_contains(words, 'capital')) AS t
  FROM dist GROUP BY word HAVING both_docs * n > n_docs * t),
cells AS (
  SELECT *, unnest([both_docs, n_docs - both_docs, t - both_docs, n - n_docs - t + both_docs]) AS o,
         unnest([n_docs * t, n_docs * (n - t), (n - n_docs) * t, (n - n_docs) * (n - t)]) / n AS e
  FROM counts)
SELECT word, n_docs, both_docs, ln(both_docs * n / (n_docs * t)) AS pmi, 2 * sum(o * ln(o / e)) AS g2
FROM cells WHERE o > 0 GROUP BY ALL HAVING g2 >= 10.83"""


def association_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words that co-occur significantly with "capital", with effect size and test statistic."""
    return evidence.significant_associates(read_corpus(spark, sf_dir), "capital")


ASSOCIATION_STABILITY_SQL = f"""WITH {_top_associates_sql("jury")},
parts AS (SELECT word, board, count(d) AS s, count(*) AS a FROM dist SEMI JOIN leaders USING (word) GROUP BY ALL),
rests AS (
  SELECT word, removed, sum(s) FILTER (board IS DISTINCT FROM removed) AS s,
         sum(a) FILTER (board IS DISTINCT FROM removed) AS a
  FROM parts, (SELECT DISTINCT board AS removed FROM posts WHERE board IS NOT NULL) GROUP BY ALL),
extremes AS (SELECT word, min({sql.score()}) AS min_score, max({sql.score()}) AS max_score FROM rests GROUP BY word)
SELECT rank, word, score, min_score, max_score FROM leaders LEFT JOIN extremes USING (word)"""


def association_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the range of each top score for "jury" when one board at a time is left out."""
    return evidence.leave_one_group_out(read_corpus(spark, sf_dir), "jury", "board")


DISTANCE_PROFILE_SQL = f"""WITH {_top_associates_sql("capital")}
SELECT word, 1::BIGINT << (length(bin(d)) - 1) AS band, count(*) AS occurrences, count(*) / any_value(s) AS share
FROM dist JOIN leaders USING (word) WHERE d IS NOT NULL GROUP BY word, band"""


def distance_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of each top word's distances from "capital", to help choose a weight function."""
    return evidence.distance_profile(read_corpus(spark, sf_dir), "capital")


RELATED_DOCUMENTS_SQL = f"""WITH {_top_associates_sql("landmark")},
found AS (
  SELECT DISTINCT md5(text) AS text_md5, len(words) AS n_words, unnest(words) AS word
  FROM docs WHERE NOT list_contains(words, 'landmark')),
texts AS (
  SELECT text_md5, sum(score) / sqrt(n_words) AS relevance FROM found JOIN leaders USING (word)
  GROUP BY text_md5, n_words HAVING relevance > 0)
SELECT row_number() OVER (ORDER BY round(relevance, 6) DESC, text_md5) AS rank, * FROM texts QUALIFY rank <= 100"""


def related_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 texts most relevant to "landmark" that do not contain the word."""
    return evidence.related_documents(read_corpus(spark, sf_dir), "landmark")
