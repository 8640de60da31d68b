"""Fixtures that write synthetic corpus tables to temporary directories."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    base_text = generate_text("base", 120, line_words=30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        replace_words(base_text, 7),
        "MIT\nlicense, mit-LICENSE; the GNU General Public License. Apache licensed. Émit license",
        "a b c d e f a b c d e g\n\na b c d e f a b c d e g\n\n# * $ % & | < > h h h h h h",
        generate_text("long", 8000, line_words=40),
    ]
    docs = [(text, None if n % 4 == 0 else "north") for n, text in enumerate(texts)]
    pages = [
        (None if n % 3 else "http://a.example/", text) for n, text in enumerate(texts)
    ]
    benchmark_items = [None, "", generate_text("item", 30)]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), docs, benchmark_items, pages
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
