"""One local Spark session for all tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetkit-test-")
    s = local_session("*", shuffle_partitions=8, app="fleetkit-tests", checkpoint=ckpt)
    s.conf.set("fleetkit.warehouse.dir", os.path.join(ckpt, "warehouse"))
    yield s
