"""Shared SQL fragments for the queries. They follow the definitions literally and are not optimized."""

from __future__ import annotations

WEIGHTS = PRESENCE, INVERSE, SQRT = "1", "1 + 1 / d", "1 + sqrt(d)"


def ascii_lower(column: str) -> str:
    return f"translate({column}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def score(weight_sum: str = "s", occurrences: str = "a") -> str:
    return f"CASE WHEN {weight_sum} > 0 THEN ({weight_sum}) * pow(ln({weight_sum}), 3) / ({occurrences}) ELSE 0 END"


def tokens(source: str = "posts") -> str:
    """Build the CTEs `docs` (adds `row_id` and `words`) and `tok` (one row per token, with `pos` and `word`)."""
    return rf"""
docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, *,
         list_transform(regexp_extract_all(coalesce(text, ''), '\w+'), lambda w: lower(w)) AS words
  FROM {source}),
tok AS MATERIALIZED (
  SELECT * EXCLUDE (text, words), generate_subscripts(words, 1) - 1 AS pos, unnest(words) AS word FROM docs)"""


def distances(target: str, source: str = "posts") -> str:
    """Build the `dist` CTE: non-target tokens with their distance `d` to the nearest target occurrence."""
    return f"""{tokens(source)},
dist AS (
  SELECT t.*, min(abs(t.pos - h.pos)) AS d
  FROM tok t LEFT JOIN (FROM tok WHERE word = '{target}') h USING (row_id)
  WHERE t.word <> '{target}' GROUP BY ALL)"""


def cursor_distances(target: str, source: str = "posts") -> str:
    """Build the `dist` CTE with `d` measured to the lagging cursor, which never passes the nearest target's ordinal."""
    return f"""{tokens(source)},
hit AS (
  SELECT row_id, pos, row_number() OVER (PARTITION BY row_id ORDER BY pos) - 1 AS ordinal
  FROM tok WHERE word = '{target}'),
near AS (
  SELECT t.*, min(abs(t.pos - h.pos)) AS nearest, arg_min(h.ordinal, [abs(t.pos - h.pos), h.pos]) AS wanted
  FROM tok t LEFT JOIN hit h USING (row_id) WHERE t.word <> '{target}' GROUP BY ALL),
turns AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY pos) AS turn FROM near),
moved AS (
  SELECT *, turn + least(0, min(wanted - turn) OVER (PARTITION BY row_id ORDER BY pos)) AS ordinal FROM turns),
dist AS (SELECT m.*, abs(m.pos - h.pos) AS d FROM moved m LEFT JOIN hit h USING (row_id, ordinal))"""


def scored(weight: str = PRESENCE, by: str = "", source: str = "dist") -> str:
    """Build the `scored` CTE: each word's weight sum `s`, occurrence count `a` and `score`."""
    return f"""
scored AS (
  SELECT *, {score()} AS score
  FROM (SELECT {by and by + ","} word, sum(CASE WHEN d IS NULL THEN 0 ELSE {weight} END)::DOUBLE AS s, count(*) AS a
        FROM {source} GROUP BY ALL))"""


def ranked(by: str = "", where: str = "true") -> str:
    """Build the `ranked` CTE: the rows of `scored` that satisfy `where`, with their `rank`."""
    return f"""
ranked AS (
  SELECT *, row_number() OVER ({by and "PARTITION BY " + by} ORDER BY round(score, 6) DESC, word) AS rank
  FROM scored WHERE {where})"""


def top(k: int = 100, by: str = "", where: str = "true") -> str:
    """Build the `ranked` CTE and the final SELECT of the top `k` words per group."""
    return f"""{ranked(by, where)}
SELECT {by and by + ","} rank, word, score FROM ranked WHERE rank <= {k}"""


def ranking(target: str, weight: str = PRESENCE, source: str = "posts") -> str:
    """Build the complete query for one target's top 100 words."""
    return f"WITH {distances(target, source)}, {scored(weight)}, {top()}"


WATCHED_TARGETS = f"SELECT DISTINCT {ascii_lower('term')} AS target, target AS term FROM watch_terms WHERE term IS NOT NULL"


def scored_per_target(weight: str = PRESENCE, terms_sql: str = WATCHED_TARGETS) -> str:
    """Build the `counts` CTE and the per-`target` `dist` and `scored` CTEs for words in the target's documents."""
    return f"""{tokens()},
hit AS (SELECT target, row_id, pos FROM tok JOIN ({terms_sql}) ON word = term),
dist AS (
  SELECT target, row_id, t.pos, word, min(abs(t.pos - h.pos)) AS d
  FROM tok t JOIN hit h USING (row_id) GROUP BY ALL HAVING d > 0),
counts AS (SELECT word, count(*) AS a FROM tok GROUP BY word),
scored AS (
  SELECT *, {score()} AS score
  FROM (SELECT target, word, sum({weight})::DOUBLE AS s FROM dist GROUP BY ALL) JOIN counts USING (word))"""


def meetings(window: int) -> str:
    """Build the `met` CTE: co-occurrences of two different words at a distance `d` of at most `window`."""
    return f"""{tokens()},
met AS (
  SELECT least(t.word, u.word) AS word_a, greatest(t.word, u.word) AS word_b, d
  FROM (SELECT row_id, pos, word, unnest(range(1, {window + 1})) AS d FROM tok) t
  JOIN tok u ON u.row_id = t.row_id AND u.pos = t.pos + d WHERE t.word <> u.word)"""
