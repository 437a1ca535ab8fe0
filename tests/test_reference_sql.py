"""Every deterministic query equals its reference SQL run by DuckDB."""

import pytest

from chatlake.plans import dates, jobs, merge, merged_files, queries, reports
from chatlake.plans.reference_sql import BY_QUERY
from tests.conftest import duck
from tests.helpers import norm, rows_of

MODULES = (queries, jobs, merge, reports, dates, merged_files)
NAMES = sorted(n for n in BY_QUERY if not n.startswith("stream_"))


def run(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    got = run(name)(spark, folder)
    rel = duck(folder).sql(BY_QUERY[name])
    assert got.columns == rel.columns
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert rows_of(got) == want
