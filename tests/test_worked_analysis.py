"""Analysis tests with hand-computed results. `score(S, A)` scores weight sum `S` and occurrence count `A`."""

from datetime import date, datetime, timezone
from math import hypot, log, sqrt

from tests.compare import assert_rows
from tests.naive import md5, score
from wordkin.analysis import comparisons, evidence
from wordkin.analysis.ranking_files import compare_editions, load_ranking_files
from wordkin.analysis.snowball import expand_associations
from wordkin.models.distance_fit import fit_distance_weights
from wordkin.models.profiles import target_similarity
from wordkin.operators.targets import targets_from_column
from wordkin.sources.tables import SCHEMAS


def test_significant_associates(corpus):
    # Two contingency table cells for "purr" have 4 documents where 2 are expected; "the" is in every document.
    documents = corpus(*["cat purr purr the"] * 4, *["dog the"] * 4)
    assert_rows(
        evidence.significant_associates(documents, "cat"),
        [("purr", 4, 4, log(2), 16 * log(2))],
    )


def test_leave_one_group_out(table):
    rows = [("x", "cat a a a"), ("y", "cat a a"), ("z", "a"), (None, "a")]
    score_ranges = evidence.leave_one_group_out(
        table("board string, text string", rows), "cat", "board"
    )
    assert_rows(score_ranges, [(1, "a", score(5, 7), score(2, 4), score(5, 6))])


def test_association_shift(table):
    rows = [
        ("old", "cat a a a b b gone"),
        ("new", "cat b b b a a"),
        ("new", "a"),
        ("other", "cat a"),
    ]
    shift = comparisons.association_shift(
        table("corpus string, text string", rows), "cat", "old", "new"
    )
    rank_changes = [
        ("a", score(3, 3), score(2, 3), 1, 2, -1),
        ("b", score(2, 2), score(3, 3), 2, 1, 1),
    ]
    assert_rows(shift, [*rank_changes, ("gone", 0.0, None, 3, None, None)])


def test_top_contributors(corpus):
    contributors = evidence.top_contributors(
        corpus("cat a", "a cat a a", "a a a a a", "cat b"), "cat", k=1
    )
    assert_rows(contributors, [("a", 1, 1, 3, 0.75), ("a", 2, 0, 1, 0.25)])


def test_expand_associations_stops_when_frontier_is_empty(corpus):
    documents = corpus("cat milk milk", "milk cow cow cow")
    expected = [(1, "cat", 1, "milk", score(2, 3)), (2, "milk", 1, "cow", score(3, 3))]
    assert_rows(expand_associations(documents, "cat"), expected)


def test_rolling_windows(table):
    months = {1: "cat a a", 3: "cat a", 4: "cat a b a a a"}
    rows = [
        (datetime(2006, month, 15, tzinfo=timezone.utc), text)
        for month, text in months.items()
    ]
    rolling = comparisons.rolling_association(
        table("posted_at timestamp, text string", [*rows, (None, "a")]), "cat"
    )
    assert_rows(
        rolling,
        [
            (date(2006, month, 1), 1, "a", score(n, n))
            for month, n in {1: 2, 3: 3, 4: 5}.items()
        ],
    )


def test_contrast_targets(corpus):
    contrast = comparisons.contrast_targets(
        corpus("cat a a a both both", "dog a a b b both both"), "cat", "dog"
    )
    assert_rows(
        contrast,
        [("cat", 1, "a", score(3, 5), score(2, 5)), ("dog", 1, "b", score(2, 2), 0.0)],
    )


def test_directional_association(corpus):
    rankings = comparisons.directional_association(corpus("big fat cat sat fat"), "cat")
    expected_before = [
        ("before", 1, "fat", score(2, 2)),
        ("before", 2, "big", score(1.5, 1)),
    ]
    assert_rows(
        rankings,
        [
            *expected_before,
            ("after", 1, "sat", score(2, 1)),
            ("after", 2, "fat", score(1.5, 2)),
        ],
    )


def test_distance_profile(corpus):
    profile = evidence.distance_profile(corpus("a cat a a a a", "a"), "cat")
    assert_rows(profile, [("a", 1, 2, 0.4), ("a", 2, 2, 0.4), ("a", 4, 1, 0.2)])


def test_related_documents(corpus):
    related = evidence.related_documents(
        corpus("cat a a b b b", "a b b z", "a b b z", "a", "z"), "cat"
    )
    assert_rows(
        related,
        [
            (1, md5("a b b z"), (score(2, 5) + score(3, 7)) / sqrt(4)),
            (2, md5("a"), score(2, 5)),
        ],
    )


def test_target_similarity(corpus, table):
    documents = corpus("cat dog dog a a", "dog b b b", "eel")
    cat = {"a": score(2, 2), "dog": score(2, 3)}
    dog = {"a": score(2, 2), "b": score(3, 3)}
    cosine = cat["a"] * dog["a"] / hypot(*cat.values()) / hypot(*dog.values())
    terms = targets_from_column(table("term string", [("cat",), ("dog",), ("eel",)]))
    assert_rows(
        target_similarity(documents, terms), [("cat", "dog", cosine, cat["dog"], 0.0)]
    )


def test_fit_distance_weights(corpus, table):
    # The only associate is at distance 1 and the other words at 2, so the fit passes through (1, 1) and (1/2, 0).
    fit = fit_distance_weights(
        corpus("y a cat a z"),
        targets_from_column(table("term string", [("cat",)])),
        k=1,
    )
    assert_rows(fit, [("cat", 4, -1.0, 2.0)])


def test_load_ranking_files(table, tmp_path):
    lines = ["score\tword", "2.5\ta", "", " 4.25E-4  b ", "3.0\tc", "1.0\ta"]
    rows = table(
        SCHEMAS["report_lines"],
        [(1, "baseline", *line) for line in enumerate(lines, start=1)],
    )
    valid = [
        (2, "ok", 2.5, "a"),
        (4, "ok", 0.000425, "b"),
        (5, "out_of_order", 3.0, "c"),
        (6, "repeated", 1.0, "a"),
    ]
    loaded = load_ranking_files(rows, f"{tmp_path}/out").drop("report_id", "edition")
    assert_rows(loaded, [(1, "malformed", None, None), *valid])


def test_compare_editions(table):
    files = {
        (1, "baseline"): ["1.0\ta", "1.0\tb"],
        (1, "rerun"): ["1.0000000001\tb", "1.0\ta"],
        (2, "baseline"): ["3.0\tsame", "2.0\tchanged", "1.0\tmissing"],
        (2, "rerun"): ["3.0\tsame", "2.1\tchanged", "1.0\textra", "0.5\tsame"],
    }
    rows = [
        (*file_key, *line)
        for file_key, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    assert_rows(
        compare_editions(table(SCHEMAS["report_lines"], rows)),
        [(1, 2, 0, 0, 0, True), (2, 1, 1, 1, 1, False)],
    )
