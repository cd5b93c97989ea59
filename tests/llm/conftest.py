"""A session and small tables of made-up texts for the corpus operators."""

from __future__ import annotations

import tempfile

import pytest

from fleetkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("*", shuffle_partitions=4, app="corpus-tests", checkpoint=tempfile.mkdtemp(prefix="corpus-"))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; an extra column bears a name that operators use themselves."""
    def build(texts, first=0):
        rows = [(first + i, t, "en", f"src{i % 3}", None if t is None else len(t), i) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, count int").repartition(3)
    return build
