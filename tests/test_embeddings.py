import numpy as np

from tests.archive import make_topic_texts
from wordkin.models.embeddings import fit_word_vectors


def test_fit_does_not_shuffle_one_row_per_edge(corpus, shuffled_bytes):
    documents_df = corpus(*make_topic_texts(1000, "p", n_words=1000, length=103))
    assert (
        shuffled_bytes(lambda: fit_word_vectors(documents_df, n_dimensions=8).collect())
        < 16 * 1000 * 500
    )


def test_words_without_neighbours_have_no_vectors(corpus):
    assert (
        fit_word_vectors(corpus(None, "alone", "echo echo"), 4, n_steps=2).collect()
        == []
    )
