"""Word-association analytics for large text corpora on Spark."""

from wordkin.functions.weights import LabelledWeight
from wordkin.jobs.ingest import import_corpus
from wordkin.jobs.rank import RankSettings, rank_corpus
from wordkin.operators.distances import target_distances, weigh
from wordkin.operators.ranking import cooccurrence, rank_words, top_k, top_k_per_score
from wordkin.operators.stats import score_words, word_stats
from wordkin.operators.tokens import tokenize
from wordkin.session import build_session

__all__ = [
    "LabelledWeight",
    "RankSettings",
    "build_session",
    "cooccurrence",
    "import_corpus",
    "rank_corpus",
    "rank_words",
    "score_words",
    "target_distances",
    "tokenize",
    "top_k",
    "top_k_per_score",
    "weigh",
    "word_stats",
]
